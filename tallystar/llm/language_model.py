"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood estimates of each
order. The weights are bucketed by the longest context seen in training and the integer log2 of its count. They are
fitted by expectation-maximisation on leave-one-out counts: each training document is predicted from all the others,
which only requires subtracting its own counts.

The model is never collected or broadcast. The corpus is materialized once as blocks of dictionary-encoded tokens, and
each block receives the global counts of only the n-grams it contains. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import lengths_to_offsets, splitmix64
from tallystar.llm.count_exchange import exchange_counts, pack, unpack_totals, unpack
from tallystar.llm.words import (
    SLICE_BYTES,
    hash_words,
    prepare_texts,
    rebatch_by_bytes,
    split_words,
)
from tallystar.operators.unions import union_all
from tallystar.sources.scratch import condensed, shuffle_cleanup, materialize

MAX_ORDER = 6

# Sentinel hashes for the end-of-text token and the start-of-text padding.
_END, _START = np.uint64(1), np.uint64(2)
_NUM_LOG2_BUCKETS = 64
_EM_STEPS = 200
_EM_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _CorpusStats:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


class _TokenBlock:
    """The concatenated tokens of a batch of documents."""

    def __init__(self, row: dict) -> None:
        self.ids = row["ids"]
        self.lengths = np.array(row["lengths"])
        self.learned = np.array(row["learned"])
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self._words = unpack(row["words"], np.uint64)
        self._codes = unpack(row["codes"])

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if order == 1:
            return self._words, self._codes
        ngram_hashes = token_hashes = self._words[self._codes]
        for _ in range(order - 1):
            ngram_hashes = splitmix64(
                splitmix64(self.previous(ngram_hashes, _START)) + token_hashes
            )
        return np.unique(ngram_hashes, return_inverse=True)

    def previous(self, token_values: np.ndarray, start_value: object) -> np.ndarray:
        shifted = np.roll(token_values, 1)
        shifted[self.starts] = start_value
        return shifted

    def per_token(self, document_values: np.ndarray) -> np.ndarray:
        return np.repeat(document_values, self.lengths)

    def per_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, self.starts)

    def counts(self, answers: pa.Table, order: int, deleted: bool) -> np.ndarray:
        """Return the training count of the n-gram ending at each token, excluding its own document if `deleted`."""
        _, indices = self.ngrams(order)
        counts = unpack_totals(answers.filter(pc.equal(answers["order"], order)))[
            indices
        ]
        if deleted:
            ngram_doc_keys = indices * len(self.lengths) + self.per_token(
                np.arange(len(self.lengths))
            )
            _, indices, in_doc_counts = np.unique(
                ngram_doc_keys, return_inverse=True, return_counts=True
            )
            counts -= in_doc_counts[indices] * self.per_token(self.learned)
        return counts

    def estimates(
        self, counts: list[np.ndarray], n_tokens: object, n_documents: object
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its maximum-likelihood estimate per order (0 for an unseen context).

        Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending one token earlier.
        """
        context_counts = [
            np.broadcast_to(n_tokens, len(self._codes)),
            *(self.previous(row, n_documents) for row in counts[:-1]),
        ]
        buckets = np.zeros(len(self._codes), np.int64)
        estimates = np.zeros((len(counts), len(self._codes)))
        for order, (count, context_count) in enumerate(zip(counts, context_counts), 1):
            seen = context_count > 0
            np.divide(count, context_count, out=estimates[order - 1], where=seen)
            buckets[seen] = order * _NUM_LOG2_BUCKETS + (
                np.frexp(context_count[seen])[1] if order > 1 else 0
            )
        return buckets, estimates


@condensed
def score_documents(
    docs: DataFrame,
    learn_from: Column,
    *,
    order: int = 3,
    block_bytes: int = SLICE_BYTES,
    fan_in: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train an n-gram model on the rows where `learn_from` is true, and score every row with it.

    The full text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token.
    Returns each row's id and:

    - ``learned``: whether the row is in the training set. Such scores are in-sample, so compare them only with
      those of other training rows.
    - ``n_tokens``: the row's token count; ``n_known``: how many of those tokens occur in training.
    - ``train_tokens``: the total token count of the training set.
    - ``score``: the model's log10 probability of the text. All out-of-vocabulary words count as one extra word type.
    - ``base_score``: the log10 probability under an add-one unigram model, as a baseline.

    A null or blank text has only the end token, and a null `learn_from` is treated as false. Every row is a document,
    including duplicates and rows with a null id. If the training set is empty, both scores are 0. Other columns are
    ignored, and empty input gives an empty result. `block_bytes` and `fan_in` bound task memory and do not affect
    the results.
    """
    if not (1 <= order <= MAX_ORDER and block_bytes >= 1 and fan_in >= 2):
        raise ValueError(
            f"order must be 1 to {MAX_ORDER}, block_bytes positive and fan_in at least 2"
        )
    texts = prepare_texts(
        docs,
        id_column,
        text_column,
        F.coalesce(learn_from, F.lit(False)).alias("learned"),
    )
    blocks = materialize(_encode_blocks(texts, block_bytes))
    n_blocks, n_documents, n_tokens = blocks.agg(
        F.count("*"), F.sum("documents"), F.sum("tokens")
    ).first()

    # Materialize each order separately so that only one order's count requests are on disk at a time.
    counts_by_order = [
        materialize(
            exchange_counts(
                blocks, n_blocks, partial(_count_ngrams, order=n), fan_in
            ).withColumn("order", F.lit(n))
        )
        for n in range(1, order + 1)
    ]
    corpus = _CorpusStats(
        n_documents, n_tokens, counts_by_order[0].agg(F.sum("counted_keys")).first()[0]
    )
    global_counts = union_all(counts_by_order)

    def map_blocks(
        func: Callable[..., pa.Table], schema: str, *args: object
    ) -> DataFrame:
        def process_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
            return func(
                _TokenBlock(*block.to_pylist()), block_counts, order, corpus, *args
            )

        return (
            blocks.groupBy("block")
            .cogroup(global_counts.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )

    sum_columns = [f"estimate_{n}" for n in range(1, order + 1)]
    held_out_stats = map_blocks(
        _aggregate_held_out_estimates,
        "bucket long, cell long, tokens long, "
        + ", ".join(f"{s} double" for s in sum_columns),
    )
    weights = _fit_interpolation_weights(held_out_stats, sum_columns, corpus)
    schema = "id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_blocks(_score_block, schema, weights).withColumnRenamed("id", id_column)


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            words = split_words(batch["text"])
            hashes, code_mapping = np.unique(
                np.append(hash_words(words.vocabulary), _END), return_inverse=True
            )
            codes = code_mapping[
                np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
            ]
            lengths = np.diff(words.offsets) + 1
            is_training = batch["learned"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays([0, len(batch)], batch["id"]),
                    "lengths": [lengths],
                    "learned": [is_training],
                    "documents": [int(is_training.sum())],
                    "tokens": [int(lengths[is_training].sum())],
                    "words": [pack(hashes)],
                    "codes": [pack(codes)],
                }
            )

    schema = (
        "ids array<long>, lengths array<long>, learned array<boolean>, documents long, tokens long,"
        " words binary, codes binary"
    )
    return texts.mapInArrow(encode, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _count_ngrams(row: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    block = _TokenBlock(row)
    keys, indices = block.ngrams(order)
    return keys, np.bincount(
        indices[block.per_token(block.learned)], minlength=len(keys)
    )


def _aggregate_held_out_estimates(
    block: _TokenBlock, answers: pa.Table, order: int, corpus: _CorpusStats
) -> pa.Table:
    """Compute leave-one-document-out estimates for training tokens, and sum them by bucket and per-order log2 bin."""
    counts = [block.counts(answers, n, deleted=True) for n in range(1, order + 1)]
    n_other_tokens = corpus.tokens - block.per_token(block.lengths * block.learned)
    buckets, estimates = block.estimates(
        counts, n_other_tokens, corpus.documents - block.learned
    )

    is_training = block.per_token(block.learned)
    cell_ids, estimates = buckets[is_training], estimates[:, is_training]
    for estimate in estimates:
        cell_ids = cell_ids * _NUM_LOG2_BUCKETS + np.where(
            estimate > 0, 2 - np.frexp(estimate)[1], 0
        )
    cell_ids, indices, token_counts = np.unique(
        cell_ids, return_inverse=True, return_counts=True
    )
    sums = {
        f"estimate_{n}": np.bincount(indices, row).astype(np.float64)
        for n, row in enumerate(estimates, 1)
    }
    return pa.table(
        {
            "bucket": cell_ids // _NUM_LOG2_BUCKETS**order,
            "cell": cell_ids,
            "tokens": token_counts,
        }
        | sums
    )


def _fit_interpolation_weights(
    held_out_stats: DataFrame, sum_columns: list[str], corpus: _CorpusStats
) -> np.ndarray:
    """Fit one row of weights per bucket. Buckets with no held-out tokens weight their seen orders equally."""

    def fit_bucket(group: pa.Table) -> pa.Table:
        bucket_id = group["bucket"][0].as_py()
        token_counts = group["tokens"].to_numpy()
        uniform = np.full(len(token_counts), 1 / (corpus.vocabulary + 1))
        means = [
            group[name].to_numpy() / token_counts
            for name in sum_columns[: bucket_id // _NUM_LOG2_BUCKETS]
        ]
        return pa.table(
            {
                "bucket": [bucket_id],
                "weights": [
                    fit_mixture_weights(np.stack([uniform, *means]), token_counts)
                ],
            }
        )

    cell_totals = held_out_stats.groupBy("bucket", "cell").agg(
        *[F.sum(name).alias(name) for name in ("tokens", *sum_columns)]
    )
    with shuffle_cleanup(held_out_stats.sparkSession):
        fitted_rows = (
            cell_totals.groupBy("bucket")
            .applyInArrow(fit_bucket, "bucket long, weights array<double>")
            .collect()
        )

    seen_order_mask = np.repeat(np.tri(len(sum_columns) + 1), _NUM_LOG2_BUCKETS, axis=0)
    weights = seen_order_mask / seen_order_mask.sum(axis=1, keepdims=True)
    for bucket, fitted_weights in fitted_rows:
        weights[bucket, : len(fitted_weights)] = fitted_weights
    return weights


def fit_mixture_weights(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM, given `estimates` (components x observations) and each observation's token count.

    Each component gets a pseudocount of one token, so no weight reaches zero and no text has zero probability.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_EM_STEPS):
        expected_counts = (
            weights * (estimates @ (token_counts / (weights @ estimates))) + 1
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _score_block(
    block: _TokenBlock,
    answers: pa.Table,
    order: int,
    corpus: _CorpusStats,
    weights: np.ndarray,
) -> pa.Table:
    counts = [block.counts(answers, n, deleted=False) for n in range(1, order + 1)]
    buckets, estimates = block.estimates(counts, corpus.tokens, corpus.documents)
    probabilities = weights[buckets, 0] / (corpus.vocabulary + 1)
    for n, estimate in enumerate(estimates, 1):
        probabilities += weights[buckets, n] * estimate
    return pa.table(
        {
            "id": pa.array(block.ids, pa.int64()),
            "learned": block.learned,
            "n_tokens": block.lengths,
            "n_known": block.per_document((counts[0] > 0).astype(np.int64)),
            "train_tokens": np.full(len(block.ids), corpus.tokens),
            "base_score": block.per_document(
                np.log10((counts[0] + 1) / (corpus.tokens + corpus.vocabulary + 1))
            ),
            "score": block.per_document(np.log10(probabilities)),
        }
    )

"""Toxicity classifier: a factorization machine over hashed terms, trained on labelled documents.

Each term has a linear weight and a latent factor vector, and the dot product of two factor vectors models the
interaction between their terms. This captures effects a linear model cannot, such as a word that is only offensive
when it co-occurs with the mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName
from tallystar.functions.randomness import keyed_uniform
from tallystar.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    splitmix64,
    sorted_distinct,
    expand_runs,
)
from tallystar.llm.factorization_machine import (
    FactorizationMachine,
    TermSets,
    fit_factorization_machine,
)
from tallystar.llm.words import (
    hash_words,
    prepare_texts,
    sanitize_text,
    rebatch_by_bytes,
    split_words,
    text_slices,
)
from tallystar.operators.joins import lookup_join
from tallystar.operators.unions import union_all
from tallystar.sources.scratch import shuffle_cleanup, materialize, scratch_scope

DEFAULT_THRESHOLD = 0.3

# Bytes of text a task featurizes at a time. Each word yields several terms, so terms use more memory than words.
_SLICE_BYTES = 2**20
_STEM_CHARACTERS = 5
_COMMON_TERMS = 128
# The lowest hash bit flags the extra term emitted when several distinct words in a text share the same base term.
_REPEATED_TERM_MARKER = np.uint64(1)
# Distinct word count thresholds. A text gets an extra term for each one it reaches, with the threshold as its hash.
_LENGTH_TERMS = 2 ** np.arange(3, 20, dtype=np.uint64)
# Critical value at p = 0.001 for the G-test of independence between a term and the label.
_G_TEST_CRITICAL_VALUE = 10.83
_BORDERLINE_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected terms, and the factorization machine fitted on them."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored as having no known terms."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in text_slices(texts, _SLICE_BYTES):
                scores[chunk] = self.machine.probabilities(
                    _extract_term_sets(texts[chunk], self.terms)[1]
                )
            return pa.array(scores)

        return toxicity(sanitize_text(text))


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    rank: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on a seeded sample of at most `max_examples` labelled documents. Non-zero labels mean toxic.

    Terms are lowercased alphanumeric tokens, plus five-character stems of longer tokens to cover inflections. Extra
    terms indicate that several words share a term and encode the word count: a borderline word can appear by chance
    in a long text, but rarely in a short one or in two different forms.

    Term counts are aggregated in Spark. Feature selection keeps the `max_terms` terms most associated with the label,
    plus the length terms and the most frequent terms, which may matter only through interactions. Only these are
    collected to the driver for fitting, so its memory use is bounded by the two limits regardless of text length.

    Rows with a null id or label are excluded, and null text is treated as empty. Examples are deduplicated by id,
    keeping the greatest text, and then by text; an example is toxic if any of its duplicates is. Other columns are
    ignored. With no training examples, every text scores 0.1.
    """
    if min(max_examples, max_terms) < 1 or rank < 0:
        raise ValueError(
            "max_examples and max_terms must be positive, and rank must not be negative"
        )
    texts = prepare_texts(docs, id_column, text_column)
    binary_labels = labels.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("boolean").alias("toxic"),
    )
    examples = _sample_examples(texts, binary_labels.dropna(), max_examples, seed)
    with shuffle_cleanup(docs.sparkSession):
        terms, g_statistics = _select_terms(examples, max_terms)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
            _, term_sets = _extract_term_sets(batch["text"], terms)
            term_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(term_sets.sizes), term_sets.terms.astype(np.int32)
            )
            yield batch.select(["id", "toxic"]).append_column("terms", term_lists)

    train_table = (
        examples.mapInArrow(
            featurize_batches, "id long, toxic boolean, terms array<int>"
        )
        .toArrow()
        .sort_by("id")
    )
    term_sets = TermSets(
        pc.list_value_length(train_table["terms"]).to_numpy(),
        pc.list_flatten(train_table["terms"]).to_numpy(),
    )
    # Adaptive lasso: terms with a lower G statistic get a larger L1 penalty.
    penalties = (
        _BORDERLINE_PENALTY * _G_TEST_CRITICAL_VALUE / np.maximum(g_statistics, 1)
    )
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            term_sets, train_table["toxic"].to_numpy(), penalties, rank, seed
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows scoring below `threshold`, unchanged. Each row is scored on its text alone, with no shuffle."""
    return docs.where(model.score(text_column) < threshold)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample training examples by id first, so that unsampled texts are never shuffled."""
    labelled = labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    labelled = materialize(labelled.join(texts.select("id").distinct(), "id"))
    sample_key = keyed_uniform(seed, "toxicity", "id")
    prefiltered = labelled.where(sample_key * labelled.count() < 2 * max_examples + 64)
    sampled = materialize(prefiltered.orderBy(sample_key, "id").limit(max_examples))
    deduped_by_id = (
        lookup_join(texts, sampled, "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return materialize(
        deduped_by_id.groupBy("text").agg(
            F.min("id").alias("id"), F.max("toxic").alias("toxic")
        )
    )


def _select_terms(examples: DataFrame, max_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the selected terms and their G statistics. Length terms count as significant."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
            hashes, term_sets = _extract_term_sets(batch["text"])
            is_toxic = np.repeat(
                batch["toxic"].to_numpy(zero_copy_only=False), term_sets.sizes
            )
            counts = (
                np.bincount(term_sets.terms[mask], minlength=len(hashes))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [hashes.view(np.int64), *counts], names=["term", "toxic", "clean"]
            )

    def log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
        """Return the Bernoulli log-likelihood of a group's labels at its observed toxic rate."""
        return sum(
            F.zeroifnull(count * F.ln(F.try_divide(count, n_toxic + n_clean)))
            for count in (n_toxic, n_clean)
        )

    total_toxic, total_clean = map(
        F.lit, examples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    )
    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    g_statistic = 2 * (
        log_likelihood(n_toxic, n_clean)
        + log_likelihood(total_toxic - n_toxic, total_clean - n_clean)
        - log_likelihood(total_toxic, total_clean)
    )
    term_stats = examples.mapInArrow(
        count_terms, "term long, toxic long, clean long"
    ).groupBy("term")
    term_stats = materialize(
        term_stats.agg(
            (n_toxic + n_clean).alias("texts"), g_statistic.alias("evidence")
        ).where("texts > 1")
    )
    significant_terms = (
        term_stats.where(F.col("evidence") > _G_TEST_CRITICAL_VALUE)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    common_terms = term_stats.orderBy(F.desc("texts"), "term").limit(_COMMON_TERMS)
    length_terms = term_stats.where(F.col("term").isin(_LENGTH_TERMS.tolist()))
    selected = union_all([significant_terms, common_terms, length_terms]).toArrow()
    terms, row_idx = np.unique(
        selected["term"].to_numpy().view(np.uint64), return_index=True
    )
    return terms, np.maximum(
        selected["evidence"].to_numpy()[row_idx],
        _G_TEST_CRITICAL_VALUE * np.isin(terms, _LENGTH_TERMS),
    )


def _extract_term_sets(
    texts: pa.Array, known_terms: np.ndarray | None = None
) -> tuple[np.ndarray, TermSets]:
    """Return sorted term hashes (`known_terms`, or all observed terms) and each text's terms as indices into them."""
    words = split_words(texts)
    base_hashes, terms_by_word = _extract_word_terms(
        words.vocabulary,
        (
            None
            if known_terms is None
            else sorted_distinct(known_terms & ~_REPEATED_TERM_MARKER)
        ),
    )
    word_text_idx, word_idx, _ = _count_pairs(
        expand_runs(np.diff(words.offsets))[0], words.codes
    )
    matched_terms = terms_by_word.take(
        word_idx, lengths_to_offsets(terms_by_word.sizes)
    )
    text_idx, term_idx, words_per_term = _count_pairs(
        np.repeat(word_text_idx, matched_terms.sizes), matched_terms.terms
    )
    long_text_idx, length_idx = np.nonzero(
        np.bincount(word_text_idx)[:, None] >= _LENGTH_TERMS
    )

    row_idx = np.concatenate([text_idx, text_idx[words_per_term > 1], long_text_idx])
    hashes = np.concatenate(
        [
            base_hashes[term_idx],
            base_hashes[term_idx[words_per_term > 1]] | _REPEATED_TERM_MARKER,
            _LENGTH_TERMS[length_idx],
        ]
    )
    return _index_terms(row_idx, hashes, len(texts), known_terms)


def _extract_word_terms(
    vocabulary: pa.Array, known_terms: np.ndarray | None
) -> tuple[np.ndarray, TermSets]:
    """Like `_extract_term_sets`, but for the alphanumeric tokens and stems of individual words."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+")
    word_idx = pc.list_parent_indices(tokens).to_numpy()
    tokens = tokens.flatten()
    lengths = pc.utf8_length(tokens).to_numpy()
    non_empty = lengths > 0
    has_stem = lengths > _STEM_CHARACTERS
    stems = pc.utf8_slice_codeunits(
        tokens.filter(has_stem), 0, _STEM_CHARACTERS
    ).dictionary_encode()
    stem_hashes = splitmix64(hash_words(stems.dictionary))[stems.indices.to_numpy()]
    hashes = (
        np.concatenate([hash_words(tokens.filter(non_empty)), stem_hashes])
        & ~_REPEATED_TERM_MARKER
    )
    return _index_terms(
        np.concatenate([word_idx[non_empty], word_idx[has_stem]]),
        hashes,
        len(vocabulary),
        known_terms,
    )


def _index_terms(
    row_idx: np.ndarray, hashes: np.ndarray, n_rows: int, known_terms: np.ndarray | None
) -> tuple[np.ndarray, TermSets]:
    """Return `known_terms` (by default all distinct hashes) and each row's hashes as indices into it."""
    known_terms = sorted_distinct(hashes) if known_terms is None else known_terms
    term_idx = pc.index_in(hashes, pa.array(known_terms)).fill_null(-1).to_numpy()
    row_idx = row_idx[term_idx >= 0]
    term_idx = term_idx[term_idx >= 0]
    return known_terms, TermSets(
        np.bincount(row_idx, minlength=n_rows),
        term_idx[np.argsort(row_idx, kind="stable")],
    )


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, and the count of each pair."""
    pair_keys = np.sort(first.astype(np.int64) << 32 | second)
    starts, counts = find_equal_runs(pair_keys)
    return pair_keys[starts] >> 32, pair_keys[starts] & 2**32 - 1, counts

"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds every occurrence of a vocabulary piece. The Viterbi pass over those matches tracks
the token count alongside the best score, so it needs neither a lattice nor backtracking.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator, Mapping
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallystar.llm.words import (
    split_at_word_starts,
    sanitize_text,
    map_with_cache,
    text_slices,
)

# SentencePiece encodes a space as this marker, and scores unknown characters as the minimum score minus this penalty.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Count the tokens in the highest-scoring segmentation of normalized text.

    Tie-breaking matches the unigram encoders of SentencePiece and ``tokenizers``: a path replaces another only if it
    scores strictly higher, and paths to a position are tried in order of their last piece's start, so the longest
    last piece wins ties. Scores accumulate in double precision, as in ``tokenizers``; SentencePiece rounds large sums
    and may then differ. With `byte_fallback`, an out-of-vocabulary character counts as one token per UTF-8 byte;
    otherwise, consecutive out-of-vocabulary characters count as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        # If no piece spans a word boundary, every path splits at each word start, so words can be counted separately.
        self.words_stand_alone = SPACE_MARKER in scores and not any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in scores
        )

    def count(self, text: str) -> int:
        matches = self._pieces.iter(text)
        if not self._characters.issuperset(text):
            matches = heapq.merge(
                matches, self._unknown_matches(text), key=itemgetter(0)
            )
        # Entry i describes the best path ending at character i. The sentinel at index -1 is the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        token_counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for end, (length, score, added_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if added_tokens is None:
                    added_tokens = end - 1 not in unknown_ends
                    unknown_ends.add(end)
                best_scores[end], token_counts[end] = (
                    score,
                    token_counts[end - length] + added_tokens,
                )
        return token_counts[len(text) - 1]

    def _unknown_matches(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        for index, character in enumerate(text):
            if character not in self._characters:
                yield index, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else None,
                )


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each vocabulary piece, excluding control, unknown, unused and byte pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }


def count_tokens(
    docs: DataFrame, model_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the unigram token count of each full text.

    `model_path` points to a SentencePiece model on the driver, which provides the normalizer, vocabulary and scores.
    For a unigram model, the result is that model's token count. A BPE model's vocabulary is also segmented by score,
    which is not equivalent to applying its merges.

    Null or empty text has zero tokens, and no BOS or EOS token is added. Duplicate rows are each counted, an existing
    ``n_tokens`` column is overwritten, and empty input returns an empty result. No shuffle is required.
    """
    model = SentencePieceProcessor(model_file=model_path)
    byte_fallback = any(map(model.is_byte, range(len(model))))
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model, get_piece_scores(model))
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter, cache = None, {}
        for texts in batches:
            normalizer, scores = model_broadcast.value
            counter = counter or UnigramCounter(scores, byte_fallback)
            counts = np.zeros(len(texts), np.int64)
            for batch_slice in text_slices(texts):
                normalized = [
                    normalizer.normalize(text)
                    for text in texts[batch_slice].to_pylist()
                ]
                counts[batch_slice] = _count_batch_tokens(counter, normalized, cache)
            yield pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_text(text_column)))


def _count_batch_tokens(
    counter: UnigramCounter, texts: list[str], cache: dict
) -> np.ndarray:
    if not counter.words_stand_alone:
        return np.array(list(map(counter.count, texts)))
    words = split_at_word_starts(pa.array(texts, pa.large_string()), _mark_word_starts)
    tokens_per_word = map_with_cache(
        words.vocabulary, cache, lambda uncached: map(counter.count, uncached)
    )
    return words.sum_per_text(np.array(tokens_per_word, np.int64))


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first byte of each run of `SPACE_MARKER` characters."""
    first, second, third = SPACE_MARKER.encode()
    mask = np.zeros(len(data), bool)
    mask[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    mask[3:] &= ~mask[:-3]
    return mask

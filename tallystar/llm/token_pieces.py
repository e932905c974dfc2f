"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallystar.llm.arrays import lengths_to_offsets, expand_runs
from tallystar.llm.words import (
    split_at_word_starts,
    prepare_texts,
    map_with_cache,
    rebatch_by_bytes,
)

ID_BYTES = 4

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    max_tokens: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk: the document id, chunk index (``piece``), ``start``, ``length`` and token ``ids``.

    `tokenizer_path` is a ``tokenizers`` library file on the driver. Each document is encoded in full, without adding
    special tokens, and `end_id` is appended. Only documents longer than `max_tokens` are split: the first chunk holds
    the remainder and the others are full. ``ids`` is packed as little-endian unsigned 32-bit integers.

    Null or empty text encodes to just `end_id`. Every row is treated as a document, including duplicates and rows with
    a null id. Other columns are ignored, and empty input yields an empty result. No shuffle is required.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_start_table = _build_word_start_table(json.loads(tokenizer.to_str()))
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = {}
        for batch in rebatch_by_bytes(batches):
            if word_start_table is None:
                doc_lengths, token_ids = _to_ragged_array(
                    [
                        _encode_text(broadcast_tokenizer.value, text)
                        for text in batch["text"].to_pylist()
                    ]
                )
            else:
                words = split_at_word_starts(
                    batch["text"],
                    lambda data: _mark_word_starts(data, word_start_table),
                )
                tokens_per_word, token_ids = _to_ragged_array(
                    map_with_cache(
                        words.vocabulary,
                        cache,
                        partial(_encode_words, broadcast_tokenizer.value),
                    )
                )
                token_ids = (
                    pa.LargeListArray.from_arrays(
                        lengths_to_offsets(tokens_per_word), token_ids
                    )
                    .take(words.codes)
                    .flatten()
                    .to_numpy()
                )
                doc_lengths = words.sum_per_text(tokens_per_word)
            yield _pieces(
                batch["id"],
                doc_lengths + 1,
                np.insert(token_ids, lengths_to_offsets(doc_lengths)[1:], end_id),
                max_tokens,
            )

    schema = "id long, piece int, start long, length long, ids binary"
    return (
        prepare_texts(docs, id_column, text_column)
        .mapInArrow(tokenize_batches, schema)
        .withColumnRenamed("id", id_column)
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> Iterator[bytes]:
    """Encode each word. A word of only Latin letters is a single pre-token, so it goes directly to the BPE model."""
    apply_merges = tokenizer.model.tokenize
    for word in words:
        if _LATIN_WORD.fullmatch(word):
            symbols = word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            yield array("I", [token.id for token in apply_merges(symbols)]).tobytes()
        else:
            yield _encode_text(tokenizer, word)


def _to_ragged_array(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_BYTES
    return lengths, np.frombuffer(b"".join(encoded), np.uint32)


def _pieces(
    doc_ids: pa.Array, doc_lengths: np.ndarray, token_ids: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_tokens)
    doc_idx, chunk_idx = expand_runs(chunk_counts)
    stops = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_tokens
    starts = np.maximum(stops - max_tokens, 0)
    byte_offsets = lengths_to_offsets((stops - starts) * ID_BYTES)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(chunk_idx), buffers
            ).cast(pa.binary()),
        }
    )


def _build_word_start_table(config: dict) -> np.ndarray | None:
    """Build a lookup table of bytes that always start a word after whitespace, or None if per-word encoding is unsafe.

    A plain byte-level tokenizer never merges across pre-tokenizer boundaries, so encoding each distinct word once
    produces the same ids several times faster. All other tokenizers fall back to encoding full texts.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = config["added_tokens"]
    # Added tokens must be markers such as <|end|>, which never span a word boundary or occur in a letters-only word.
    has_unsafe_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not re.fullmatch(r"<[^\s,.]+>", token["content"])
        for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or has_unsafe_tokens
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        return None
    word_start_table = np.arange(256) > ord(" ")
    word_start_table[
        _UNICODE_SPACE_LEAD_BYTES
        + [token["content"].encode()[0] for token in added_tokens]
    ] = False
    return word_start_table


def _mark_word_starts(data: np.ndarray, word_start_table: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer always starts a new match, in any context."""
    is_word_start = np.zeros(len(data), bool)
    before_word = word_start_table[data[1:]]
    line_break = (data[:-1] == ord("\n")) & before_word
    is_word_start[:-1] = (data[:-1] == ord(" ")) & before_word | line_break
    after_letter = (data[:-1] | 0x20) - ord("a") < 26
    is_word_start[1:] |= line_break | after_letter & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return is_word_start

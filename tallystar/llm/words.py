"""Split texts into dictionary-encoded words, so per-word results are computed only once per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName
from tallystar.llm.arrays import slice_by_cost, lengths_to_offsets
from tallystar.session import overridden

# Bytes of text a task processes at once. Intermediate arrays use roughly 20x as much memory.
SLICE_BYTES = 4 * 2**20

# Maximum words cached per Python worker. Frequent words tend to appear early, so no eviction is needed.
_WORD_CACHE_SIZE = 300_000


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text i are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, one integer per vocabulary entry, over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.offsets])


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def prepare_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select only ``id``, sanitized ``text`` and `extra_columns`, to avoid collisions with other input columns."""
    return docs.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
        *extra_columns,
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size. Tasks process slices, so larger batches only duplicate data in memory."""
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}
    )


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of `texts` of about `max_bytes` each. An oversized text is never split."""
    return slice_by_cost(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each ``text`` column holds about `max_bytes`."""
    for batch in batches:
        for batch_slice in text_slices(batch["text"], max_bytes):
            yield batch[batch_slice]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty words produced by empty texts and by leading or trailing whitespace.
    blanks = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, blanks),
        offsets - np.searchsorted(blanks, offsets),
    )


def split_at_word_starts(
    texts: pa.Array, mark_starts: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts losslessly before each UTF-8 byte flagged by `mark_starts`.

    `mark_starts` may look ahead one byte. Its flag on a text's last byte is ignored, since that lookahead would read
    into the next text.
    """
    _, offset_buffer, byte_buffer = (large := texts.cast(pa.large_string())).buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64)[
        large.offset : large.offset + len(large) + 1
    ]
    data = np.frombuffer(byte_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.append(mark_starts(data), True)
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def map_with_cache(
    words: pa.Array, cache: dict, compute: Callable[[Sequence[str]], Iterable]
) -> list:
    """Return a result for each word, calling `compute` on cache misses. New results are cached until `cache` is full."""
    strings = words.to_numpy(zero_copy_only=False)
    results = list(map(cache.get, strings))
    misses = [index for index, result in enumerate(results) if result is None]
    for index, result in zip(misses, compute(strings[misses].tolist()), strict=True):
        results[index] = result
    cache.update(
        (strings[index], results[index])
        for index in misses[: _WORD_CACHE_SIZE - len(cache)]
    )
    return results

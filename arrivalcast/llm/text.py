"""Word tokenization helpers for Spark columns and for Arrow and NumPy arrays within tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

# Words are split on ASCII whitespace only.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"

CHUNK_BYTES = 4 * 2**20

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def doc_id() -> Column:
    return col("doc_id").cast("long")


def sanitized_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id().alias("doc_id"), sanitized_text().alias("text"))


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of text, excluding their last row, to bound task memory."""
    for batch in batches:
        string_columns = (
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        )
        row_bytes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64)
            for column in string_columns
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_bytes) - row_bytes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    row_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def window_hashes(
        self, window_size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit rolling hash of each window of ``window_size`` words, and the offsets of each text's hashes.

        If ``keep_short`` is true, a text with at least one word but fewer than ``window_size`` counts as one window.
        """
        lengths = self.lengths()
        window_counts = np.maximum(
            lengths - window_size + 1, (lengths > 0) & keep_short
        )
        starts = ranges(self.bounds[:-1], window_counts)
        ends = starts + np.repeat(np.minimum(lengths, window_size), window_counts)

        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        terms = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.ids]
        terms *= _powers(_HASH_BASE, len(terms))
        prefix_sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=prefix_sums[1:])
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
            _HASH_BASE_INVERSE, len(terms)
        )[starts]
        hashes ^= hashes >> np.uint64(32)
        return hashes.view(np.int64), lengths_to_offsets(window_counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        encoded.dictionary,
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

"""Deduplicate substrings using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference. Documents are split into blocks that overlap by ``window - 1`` words, so every
window is fully contained in the block where it starts. A fingerprint index maps each block to earlier blocks that
together contain all of its duplicate windows; no other block could contribute a long factor. The block is then
greedily factorized against each reference block at the word level, and the long factors are the duplicate spans.
Fingerprints are only used to select reference blocks, so a hash collision cannot cause a word to be removed.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from arrivalcast.llm.fingerprints import find_duplicate_fingerprints
from arrivalcast.llm.frames import as_table, bind_once
from arrivalcast.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    iter_chunks,
    select_id_and_text,
    ranges,
    split_words,
    extract_words,
)

WINDOW_WORDS = 20
BLOCK_WORDS = 256

# Parsing maps each distinct word to a code point above the surrogate range. A chunk of this size cannot exhaust them.
_FIRST_SYMBOL = 0xE000
_PARSE_BYTES = 2 * 2**20


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Find spans of at least ``window`` words that also occur under a smaller ``doc_id`` or earlier in the same text.

    Spans may overlap, and their union covers exactly the words of all windows with an earlier occurrence. Rows with a
    null ``doc_id`` cannot be ordered and are ignored. Rows that share an ID are versions of one document,
    distinguished by ``text_hash``. Between versions, only an occurrence at an earlier offset counts, so identical rows
    are not marked as duplicates of each other.

    Returns:
        A DataFrame with ``doc_id``, ``text_hash``, ``start``, ``length``, ``source_doc_id`` and ``source_start``.
        Offsets and lengths are measured in words.
    """
    if window < 1 or block_words < 1:
        raise ValueError("window and block_words must be positive")
    texts = select_id_and_text(docs).filter("doc_id is not null")

    def fingerprint_windows(chunk: pa.RecordBatch) -> np.ndarray:
        hashes, offsets = split_words(chunk["text"]).window_hashes(window)
        window_counts = np.diff(offsets)
        block_ids = ranges(np.zeros_like(window_counts), window_counts) // block_words
        return np.column_stack(
            [hashes, np.repeat(chunk["doc_id"].to_numpy(), window_counts), block_ids]
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _PARSE_BYTES):
            yield _parse_blocks(chunk, window, block_words)

    duplicates = find_duplicate_fingerprints(
        texts, fingerprint_windows, ["doc_id", "block"]
    )
    pairs = as_table(
        duplicates.drop("shared", "first_shared").distinct(), "block-pairs"
    )
    blocks = as_table(_extract_blocks(texts, pairs, window, block_words), "blocks")
    references = blocks.select("doc_id", "block", "words").toDF(
        "first_doc_id", "first_block", "first_words"
    )
    pairs_with_words = pairs.join(references, ["first_doc_id", "first_block"]).join(
        blocks, ["doc_id", "block"]
    )
    schema = "doc_id long, text_hash long, start long, length long, source_doc_id long, source_start long"
    return as_table(pairs_with_words.mapInArrow(parse_batches, schema), "spans")


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove the words covered by `find_duplicate_spans` from each document.

    Each word is removed with its trailing whitespace; all other whitespace is preserved. Texts with fewer than
    ``window`` words and rows with a null ID are unchanged.

    Returns:
        One row per input row, with ``doc_id``, the deduplicated ``text`` and the removed word count, ``n_removed``.
    """
    doc_keys = ["doc_id", "text_hash"]
    spans = find_duplicate_spans(docs, window, block_words).withColumn(
        "end", col("start") + col("length")
    )
    preceding_rows = (
        Window.partitionBy(*doc_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("covered", zeroifnull(F.max("end").over(preceding_rows)))
    gap_length = greatest(col("start") - col("covered"), lit(0))
    edits = spans.groupBy(*doc_keys).agg(
        sort_array(
            collect_list(
                when(gap_length > 0, struct("covered", gap_length.alias("length")))
            )
        ).alias("gaps"),
        F.max("end").alias("tail"),
        (F.max("end") - F.sum(gap_length)).alias("n_removed"),
    )

    def remove_spans(words: Column) -> Column:
        gap_words = flatten(
            transform(
                "gaps", lambda gap: F.slice(words, gap["covered"] + 1, gap["length"])
            )
        )
        leading_whitespace = regexp_extract("text", f"^[{WHITESPACE_CHARS}]*", 0)
        return concat_ws(
            "",
            leading_whitespace,
            gap_words,
            F.slice(words, col("tail") + 1, size(words)),
        )

    docs_with_edits = (
        select_id_and_text(docs)
        .withColumn("text_hash", xxhash64("text"))
        .join(edits, doc_keys, "left")
    )
    words_with_whitespace = regexp_extract_all(
        "text", lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
    )
    text = when(col("tail").isNull(), col("text")).otherwise(
        bind_once(words_with_whitespace, remove_spans)
    )
    return docs_with_edits.select(
        "doc_id", text.alias("text"), zeroifnull("n_removed").alias("n_removed")
    )


def find_long_factors(
    target: str, reference: str, window: int, same_block: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, source)`` for each greedy factor of ``target`` with at least ``window`` symbols.

    A standard greedy parse would miss a duplicate window that crosses the end of a factor, so parsing resumes at the
    first window that extends past that boundary. If ``same_block`` is true, a source must start before its factor.
    """
    first_offsets = {
        reference[i : i + window]: i for i in range(len(reference) - window, -1, -1)
    }

    def find_source(length: int) -> int:
        return reference.find(
            target[start : start + length],
            first_match,
            start + length - 1 if same_block else None,
        )

    start = 0
    while start + window <= len(target):
        first_match = first_offsets.get(target[start : start + window])
        if first_match is not None and (first_match < start or not same_block):
            candidate_lengths = range(window + 1, len(target) - start + 1)
            length = window + bisect_left(
                candidate_lengths, True, key=lambda length: find_source(length) < 0
            )
            yield start, length, find_source(length)
            start += length - window
        start += 1


def _extract_blocks(
    texts: DataFrame, pairs: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Return the space-joined words of every block referenced in ``pairs``."""
    block_keys = pairs.select("doc_id", "block").union(
        pairs.select("first_doc_id", "first_block")
    )
    blocks_by_doc = block_keys.groupBy("doc_id").agg(
        collect_set("block").alias("blocks")
    )

    def slice_block(words: Column, block: Column) -> Column:
        word_slice = F.slice(words, block * block_words + 1, block_words + window - 1)
        return struct(block.alias("block"), concat_ws(" ", word_slice).alias("words"))

    blocks = bind_once(
        extract_words("text"),
        lambda words: transform("blocks", lambda block: slice_block(words, block)),
    )
    doc_versions = texts.withColumn("text_hash", xxhash64("text")).join(
        blocks_by_doc, "doc_id"
    )
    return doc_versions.select("doc_id", "text_hash", inline(blocks)).distinct()


def _parse_blocks(
    pairs: pa.RecordBatch, window: int, block_words: int
) -> pa.RecordBatch:
    words = split_words(pa.concat_arrays([pairs["words"], pairs["first_words"]]))
    symbols = (words.ids + _FIRST_SYMBOL).astype("<u4").tobytes().decode("utf-32-le")
    blocks = [symbols[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    doc_ids, block_ids, source_doc_ids, source_block_ids = (
        pairs[name].to_numpy()
        for name in ("doc_id", "block", "first_doc_id", "first_block")
    )
    factors = [
        (row, *factor)
        for row, same_block in enumerate(
            ((doc_ids == source_doc_ids) & (block_ids == source_block_ids)).tolist()
        )
        for factor in find_long_factors(
            blocks[row], blocks[len(pairs) + row], window, same_block
        )
    ]
    row_indices, starts, lengths, source_starts = (
        np.array(factors, np.int64).reshape(-1, 4).T
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[row_indices],
            "text_hash": pairs["text_hash"].take(row_indices),
            "start": block_ids[row_indices] * block_words + starts,
            "length": lengths,
            "source_doc_id": source_doc_ids[row_indices],
            "source_start": source_block_ids[row_indices] * block_words + source_starts,
        }
    )

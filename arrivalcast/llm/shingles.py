"""Build the shingle sets of a corpus and prune them to near-duplicate candidates."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from arrivalcast.llm.fingerprints import find_duplicate_fingerprints
from arrivalcast.llm.frames import as_table
from arrivalcast.llm.text import (
    lengths_to_offsets,
    iter_chunks,
    doc_id,
    split_words,
    sanitized_text,
)

# Number of 64-bit rows in the bitmap built by `_prefilter_by_bitmap`.
_BITMAP_ROWS = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``words`` consecutive ASCII-lowercased words, or all the words of a shorter text. Shingles are
    compared by their 64-bit hashes.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        hashes, offsets = split_words(pc.ascii_lower(texts)).window_hashes(
            self.words, keep_short=True
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = np.append(hashes != np.roll(hashes, 1), True)
        distinct_mask[offsets] = True
        return np.split(
            hashes[distinct_mask[:-1]], lengths_to_offsets(distinct_mask)[offsets[1:-1]]
        )

    def reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


class ShingleSets(NamedTuple):
    """Output tables of `shingle_sets`. The ``row`` column holds a `row_key`.

    Attributes:
        members: One record per input row, with ``row`` and the ``size`` and ``digest`` of its shingle set.
        classes: One equivalence class per distinct non-empty set, with ``set_id``, ``digest``, its first ``row`` and
            its row count, ``copies``.
        candidates: One record per class that may match another, with ``set_id``, ``copies``, ``size`` and ``shingles``.
    """

    members: DataFrame
    classes: DataFrame
    candidates: DataFrame


def row_key() -> Column:
    """Return a composite key of document ID and text hash that sorts by ID, nulls last."""
    return struct(
        doc_id().isNull().alias("no_id"),
        doc_id().alias("doc_id"),
        xxhash64(sanitized_text()).alias("hash"),
    )


def max_unshared_shingles(similarity: SimilarityConfig) -> Column:
    """Return the maximum number of a set's ``size`` shingles that can be missing from a matching set."""
    return expr(f"size * {100 - similarity.percent} div 100")


def shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> ShingleSets:
    """Group identical sets into equivalence classes and materialize shingles for those `_prune_candidates` keeps."""
    texts = docs.select(row_key().alias("row"), sanitized_text().alias("text"))

    def summarize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = similarity.sets(chunk["text"])
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "owner": _owner_ids(sets),
                    "size": [len(shingles) for shingles in sets],
                    "screened": [
                        np.count_nonzero(_is_in_hash_sample(shingles, similarity))
                        for shingles in sets
                    ],
                }
            )

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = pa.array(similarity.sets(chunk["text"]), pa.list_(pa.int64()))
            yield chunk.drop_columns("text").append_column("shingles", sets)

    row_type = texts.schema["row"].dataType.simpleString()
    summaries = texts.mapInArrow(
        summarize_sets,
        f"row {row_type}, digest binary, owner long, size long, screened long",
    )
    members = as_table(summaries, "members")
    grouped = members.filter("size > 0").groupBy("digest", "owner", "size", "screened")
    classes = grouped.agg(F.min("row").alias("row"), count("*").alias("copies"))
    classes = as_table(
        classes.withColumn("set_id", monotonically_increasing_id()), "classes"
    )

    candidate_classes = as_table(
        _prune_candidates(docs, classes, similarity), "suspects"
    )
    candidate_texts = (
        _prefilter_by_bitmap(texts, candidate_classes)
        .dropDuplicates(["row"])
        .join(candidate_classes, "row")
    )
    candidate_texts = candidate_texts.select("set_id", "copies", "size", "text")
    candidates = candidate_texts.mapInArrow(
        compute_shingles, "set_id long, copies long, size long, shingles array<long>"
    )
    return ShingleSets(members, classes, as_table(candidates, "sets"))


def _prune_candidates(
    docs: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop classes that have too many unshared shingles to match any other class.

    Only a fixed sample of the hash space is checked, and a shared shingle may be counted more than once. Both can
    only underestimate the number of unshared shingles, so pruning produces no false negatives.
    """

    def sample_fingerprints(chunk: pa.RecordBatch) -> np.ndarray:
        sets = similarity.sets(chunk["text"])
        shingles = np.concatenate(sets)
        owner_ids = np.repeat(
            _owner_ids(sets), [len(shingle_set) for shingle_set in sets]
        )
        in_sample = _is_in_hash_sample(shingles, similarity)
        return np.column_stack([shingles[in_sample], owner_ids[in_sample]])

    duplicates = find_duplicate_fingerprints(
        docs.select(sanitized_text().alias("text")), sample_fingerprints, ["owner"]
    )
    unpivoted = duplicates.selectExpr(
        "stack(2, owner, shared, first_owner, first_shared) as (owner, shared)"
    )
    shared_counts = (
        unpivoted.filter("shared > 0")
        .groupBy("owner")
        .agg(F.sum("shared").alias("shared"))
    )
    with_counts = classes.join(shared_counts, "owner", "left")
    candidates = with_counts.filter(
        col("screened") - zeroifnull("shared") <= max_unshared_shingles(similarity)
    )
    return candidates.select("row", "set_id", "copies", "size")


def _prefilter_by_bitmap(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Prefilter ``texts`` with a fixed-size broadcast bitmap (a Bloom filter) of the row keys in ``candidates``.

    Every candidate is kept, and false positives increase as the bitmap fills up. Most texts are not candidates, so
    they are dropped before the shuffle. ``row`` is cast to its exact type in ``candidates`` so that the downstream
    join needs no extra shuffle.
    """
    bucket = pmod(xxhash64("row"), lit(_BITMAP_ROWS))
    bit_mask = expr("shiftleft(1L, pmod(hash(row), 64))")
    bitmap = broadcast(
        candidates.groupBy(bucket.alias("place")).agg(bit_or(bit_mask).alias("bits"))
    )
    filtered = texts.join(
        bitmap,
        (bucket == col("place")) & (bit_mask.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )
    return filtered.withColumn(
        "row", col("row").cast(candidates.schema["row"].dataType)
    )


def _owner_ids(sets: list[np.ndarray]) -> np.ndarray:
    """Hash each set to a 64-bit ID, so that exact duplicates do not count as sharing shingles with each other."""
    return np.array(
        [xxhash.xxh3_64_intdigest(shingles.tobytes()) for shingles in sets], np.uint64
    ).view(np.int64)


def _is_in_hash_sample(
    shingles: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the shingles in the sampled part of the hash space.

    The sampling rate is 20 percentage points above the fraction of unshared shingles that rules out a document.
    """
    return (shingles & 1023) * 100 < 1024 * (120 - similarity.percent)

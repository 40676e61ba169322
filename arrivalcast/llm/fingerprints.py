"""A corpus-wide index that maps each duplicate fingerprint to an earlier occurrence.

There is about one fingerprint per word, too many to shuffle as individual rows. Tasks deduplicate map-side and emit
each fingerprint once, serialized with the others in its hash range. A passage shared by a third of all documents is
therefore shuffled once per chunk of text, not once per document.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from arrivalcast.llm.text import to_binary_array, get_bytes_and_offsets, iter_chunks
from arrivalcast.operators.partitioning import get_shuffle_partitions

_TEXT_BYTES_PER_RANGE = 4 * 2**20


def find_duplicate_fingerprints(
    texts_df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    location_cols: Sequence[str],
) -> DataFrame:
    """Pair every occurrence of a fingerprint, except the first, with one at the same or an earlier location.

    Args:
        texts_df: DataFrame with a ``text`` column and any other columns that ``extract_entries`` needs.
        extract_entries: returns one row of 64-bit integers per occurrence: the fingerprint, then its location.
        location_cols: names of the columns that identify a location. Locations are ordered by these columns.

    Returns:
        Pairs of locations, with the earlier one in the ``first_*`` columns. A pair may appear in multiple rows.
        Summed over all rows, ``shared`` (for the later location) and ``first_shared`` (for the earlier) count each
        fingerprint that a location shares with another at least once, and rarely more than once.
    """
    text_bytes = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_ranges = max(
        2 * get_shuffle_partitions(texts_df.sparkSession),
        text_bytes // _TEXT_BYTES_PER_RANGE,
    )
    output_cols = [
        *location_cols,
        *(f"first_{name}" for name in location_cols),
        "shared",
        "first_shared",
    ]

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            unique_entries, pairs = _deduplicate_entries(extract_entries(chunk))
            if len(unique_entries):
                yield _serialize_by_hash_range(
                    unique_entries, _merged(pairs), num_ranges
                )

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _find_pairs_in_range(batches, len(location_cols)):
            yield pa.record_batch(list(pairs.T), output_cols)

    serialized_df = texts_df.mapInArrow(
        partition_entries, "hash_range long, entries binary, pairs binary"
    )
    return serialized_df.groupBy("hash_range").applyInArrow(
        find_pairs, ", ".join(f"{name} long" for name in output_cols)
    )


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest entry per fingerprint, sorted by fingerprint, and (duplicate, earliest) location pairs."""
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    is_first = _is_run_start(entries[:, :1])
    repeated = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    entries[repeated] = _sort_rows(entries[repeated])

    unique_entries = entries[is_first]
    duplicates = np.flatnonzero(~is_first)
    locations = entries[duplicates, 1:]
    prev_locations = entries[duplicates - 1, 1:]
    first_locations = unique_entries[np.cumsum(is_first)[duplicates] - 1, 1:]
    is_new_location = (locations != prev_locations).any(axis=1)
    is_second_location = is_new_location & (prev_locations == first_locations).all(
        axis=1
    )
    return unique_entries, np.column_stack(
        [locations, first_locations, is_new_location, is_second_location]
    )


def _merged(pairs: np.ndarray) -> np.ndarray:
    """Merge duplicate pairs and sum their counts.

    This is worthwhile per text chunk, but not per hash range, where pairs rarely repeat in a large corpus.
    """
    pairs = _sort_rows(pairs)
    starts = np.flatnonzero(_is_run_start(pairs[:, :-2]))
    return np.hstack([pairs[starts, :-2], np.add.reduceat(pairs[:, -2:], starts)])


def _serialize_by_hash_range(
    unique_entries: np.ndarray, pairs: np.ndarray, num_ranges: int
) -> pa.RecordBatch:
    """Serialize entries into one row per hash range, distributing the pairs found so far evenly across the rows."""
    hash_range = ((unique_entries[:, 0] >> 32) + 2**31) * num_ranges >> 32
    starts = np.flatnonzero(np.diff(hash_range, prepend=-1))
    return pa.record_batch(
        {
            "hash_range": hash_range[starts],
            "entries": to_binary_array(
                unique_entries, np.append(starts, len(unique_entries))
            ),
            "pairs": to_binary_array(
                pairs, np.arange(len(starts) + 1) * len(pairs) // len(starts)
            ),
        }
    )


def _find_pairs_in_range(
    batches: Iterator[pa.RecordBatch], num_location_cols: int
) -> Iterator[np.ndarray]:
    """Yield the location pairs for one hash range.

    The buffer is deduplicated whenever it doubles, so memory scales only with the number of distinct fingerprints.
    """
    buffer = [np.empty((0, 1 + num_location_cols), np.int64)]
    for batch in batches:
        yield _deserialize_matrix(batch["pairs"], 2 * num_location_cols + 2)
        buffer.append(_deserialize_matrix(batch["entries"], 1 + num_location_cols))
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            unique_entries, pairs = _deduplicate_entries(np.concatenate(buffer))
            buffer = [unique_entries]
            yield pairs
    if len(buffer) > 1:
        yield _deduplicate_entries(np.concatenate(buffer))[1]


def _deserialize_matrix(values: pa.Array, num_cols: int) -> np.ndarray:
    return get_bytes_and_offsets(values)[0].view(np.int64).reshape(-1, num_cols)


def _sort_rows(rows: np.ndarray) -> np.ndarray:
    return rows[np.lexsort(rows.T[::-1])]


def _is_run_start(rows: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(rows), bool)
    is_start[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return is_start

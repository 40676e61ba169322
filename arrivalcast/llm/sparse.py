"""Aggregate large sparse count matrices in Spark.

A corpus has about as many nonzero cells as words, too many to shuffle as rows. Each task pre-aggregates its counts and
emits compressed blocks, one per matrix shard. Small blocks compress poorly, so each task writes to at most `FAN_OUT`
destinations. With more shards than that, counts are shuffled in multiple stages and aggregated at each one. This also
limits skew from hot rows that every task contributes to, such as the row of a very common word.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PACKED_SCHEMA = "shard int, packed binary"
FAN_OUT = 512

# Number of nonzero cells a task buffers before merging them.
_MERGE_CELLS = 2**21


class Counts(NamedTuple):
    """A sparse count matrix, stored as ascending cell indices and their counts."""

    cells: np.ndarray
    values: np.ndarray

    @classmethod
    def added(cls, parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> "Counts":
        """Sum one or more ``(cells, values)`` pairs by cell. Cell indices may be unsorted and contain duplicates."""
        cells, values = map(np.concatenate, zip(*parts))
        order = np.argsort(cells, kind="stable")
        cells, values = cells[order], values[order]
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        return cls(cells[starts], np.add.reduceat(values, starts))

    @classmethod
    def unpacked(cls, packed: bytes) -> "Counts":
        num_cells, first_cell = np.frombuffer(packed, "<i8", 2)
        byte_planes = np.frombuffer(
            pa.decompress(packed[16:], 16 * num_cells, "zstd"), np.uint8
        ).reshape(8, -1)
        payload = np.zeros(2 * num_cells, "<i8")
        for byte_index in np.flatnonzero(byte_planes.max(axis=1, initial=0)):
            payload.view(np.uint8)[byte_index::8] = byte_planes[byte_index]
        return cls(np.cumsum(payload[:num_cells]) + first_cell, payload[num_cells:])

    def packed(self) -> bytes:
        """Serialize to compressed bytes. Index deltas and counts are small, so they compress well as byte planes."""
        first_cell = self.cells[0] if len(self.cells) else 0
        payload = np.concatenate(
            [np.diff(self.cells, prepend=first_cell), self.values]
        ).astype("<i8", copy=False)
        byte_planes = payload.view(np.uint8).reshape(-1, 8).T.tobytes()
        return np.array([len(self.cells), first_cell], "<i8").tobytes() + pa.compress(
            byte_planes, "zstd", asbytes=True
        )

    def part(self, selection: np.ndarray | slice) -> "Counts":
        return Counts(self.cells[selection], self.values[selection])


class ShardLayout(NamedTuple):
    """A matrix shape and its round-robin sharding: row ``r`` is local row ``r // shards`` of shard ``r % shards``."""

    rows: int
    columns: int
    shards: int

    @property
    def shard_cells(self) -> int:
        return (self.rows // self.shards + 1) * self.columns

    def members(self, shard: int) -> np.ndarray:
        return np.arange(shard, self.rows, self.shards)

    def cells(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        local_rows, shards = np.divmod(rows.astype(np.int64, copy=False), self.shards)
        return shards * self.shard_cells + local_rows * self.columns + columns

    def places(self, shard: int, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a shard's cell indices to local row indices (into `members`) and column indices."""
        local_cells = cells - shard * self.shard_cells
        local_rows = local_cells // self.columns
        return local_rows, local_cells - local_rows * self.columns

    def spans(self) -> list[int]:
        """Return the number of shards a block covers at each shuffle stage. The last value is always 1."""
        spans = [1]
        while spans[0] * FAN_OUT < self.shards:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans

    def gather(self, packed_df: DataFrame) -> DataFrame:
        """Shuffle the blocks from `CountCombiner` to their target shards, ready for `sum_counts_by_shard`."""
        packed_df = _partition_by_shard(packed_df)
        for span in self.spans()[1:]:
            packed_df = _partition_by_shard(
                packed_df.mapInArrow(
                    partial(_merge_and_repack, self, span), PACKED_SCHEMA
                )
            )
        return packed_df


class CountCombiner:
    """Map-side combiner that sums a task's counts in bounded memory and emits `PACKED_SCHEMA` rows."""

    def __init__(self, grid: ShardLayout, span: int | None = None):
        self._grid = grid
        self._span = span or grid.spans()[0]
        self._parts: list[Counts] = []

    def add(self, counts: Counts) -> Iterator[pa.RecordBatch]:
        self._parts.append(counts)
        if sum(len(part.cells) for part in self._parts) > _MERGE_CELLS:
            self._parts = [Counts.added(self._parts)]
            if 2 * len(self._parts[0].cells) > _MERGE_CELLS:
                yield self._packs(self._parts.pop())

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self._parts:
            yield self._packs(Counts.added(self._parts))

    def send(self, parts: Iterable[Counts]) -> Iterator[pa.RecordBatch]:
        """Call `add` on each of ``parts``, then flush with `finish`."""
        for counts in parts:
            yield from self.add(counts)
        yield from self.finish()

    def _packs(self, counts: Counts) -> pa.RecordBatch:
        shard_groups = counts.cells // (self._span * self._grid.shard_cells)
        starts = np.flatnonzero(np.diff(shard_groups, prepend=-1))
        packed = [
            counts.part(slice(*bounds)).packed()
            for bounds in pairwise([*starts, len(shard_groups)])
        ]
        # Any shard in a group can relay its blocks. Choose by partition ID so that task retries are deterministic.
        shards = (
            shard_groups[starts] * self._span
            + TaskContext.get().partitionId() % self._span
        )
        return pa.record_batch(
            {"shard": shards.astype(np.int32), "packed": pa.array(packed, pa.binary())}
        )


def sum_counts_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Counts]]:
    """Yield each shard and its summed counts from the output of `ShardLayout.gather`.

    Counts are merged incrementally, so memory usage scales with the number of distinct cells.
    """
    for shard, rows in groupby(unpack_rows(batches), itemgetter(0)):
        parts, pending_cells = [], 0
        for _, counts in rows:
            parts.append(counts)
            pending_cells += len(counts.cells)
            if pending_cells > max(_MERGE_CELLS, len(parts[0].cells)):
                parts, pending_cells = [Counts.added(parts)], 0
        yield shard, Counts.added(parts)


def unpack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Deserialize each ``(shard, packed, *arrays)`` row into an int, `Counts` and NumPy arrays."""
    for batch in batches:
        for shard, packed, *arrays in zip(*batch.columns):
            yield shard.as_py(), Counts.unpacked(packed.as_py()), *(
                array.values.to_numpy() for array in arrays
            )


def _partition_by_shard(packed_df: DataFrame) -> DataFrame:
    return packed_df.repartition("shard").sortWithinPartitions("shard")


def _merge_and_repack(
    grid: ShardLayout, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(unpack_rows(batches), itemgetter(0)):
        yield from CountCombiner(grid, span).send(counts for _, counts in rows)

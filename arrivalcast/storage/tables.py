"""Merge-on-read Parquet tables, updated incrementally by writing only the changed rows.

Each change is staged and then committed with a single rename to a segment folder named for its version range,
``<first>-<last>``. Committed files are immutable, so an interrupted write is either fully applied or not applied
at all. Reads merge the segments by key. Each table assumes one writer at a time.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    max_by,
    reduce,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrivalcast.storage.files import FileSystem, escape_glob

# Compact this many segments of equal version span into one, so each row is rewritten only O(log n) times.
COMPACTION_FAN_IN = 8


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow embeds the data in the plan, so no job is needed to load it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    if not FileSystem(spark, path).exists(path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


class _Segment(NamedTuple):
    first: int
    last: int
    batch: str
    path: str


class KeyedTable:
    """A merge-on-read table with one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        rank: Column | None = None,
    ):
        """If a ``rank`` expression is given, a new row replaces an existing one only if its rank is higher."""
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._stored_schema = f"{schema}, _version bigint"
        self._precedence = (
            col("_version") if rank is None else struct(rank, -col("_version"))
        )
        self._files = FileSystem(spark, path)

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered on key columns. Call again to see later changes."""
        df = self._scan(self._live())
        return self._merged(df if key_filter is None else df.where(key_filter)).select(
            *self.schema.names
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert rows with new keys and replace those with existing keys. This operation is idempotent."""
        self._append(updates_df)

    def superseded(self) -> list[str]:
        """List the segment paths superseded by compaction. They can be expired once no reader is using them."""
        return sorted(
            segment.path for segment in set(self._segments()) - set(self._live())
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        return (
            df.groupBy(*self.keys)
            .agg(max_by(values, self._precedence).alias("row"))
            .select(*self.keys, "row.*")
        )

    def _append(self, df: DataFrame, batch_id: str = "") -> None:
        version = max((segment.last for segment in self._segments()), default=0) + 1
        self._commit(df, version, version, batch_id)
        while len(candidates := self._live()[-COMPACTION_FAN_IN:]) == COMPACTION_FAN_IN:
            if (
                candidates[0].last - candidates[0].first
                > candidates[-1].last - candidates[-1].first
            ):
                break
            self._compact(candidates)

    def _compact(self, segments: Sequence[_Segment]) -> None:
        self._commit(
            self._merged(self._scan(segments)), segments[0].first, segments[-1].last
        )

    def _commit(
        self, df: DataFrame, first_version: int, last_version: int, batch_id: str = ""
    ) -> None:
        staging_path = f"{self.path}/_staging/{uuid4().hex}"
        versioned_df = df.to(self.schema).withColumn(
            "_version", lit(last_version).cast("bigint")
        )
        # Sort by date first so that reads filtered to a few dates can skip most of a large file.
        sort_keys = sorted(self.keys, key=lambda name: name != "date")
        versioned_df.hint("rebalance").sortWithinPartitions(*sort_keys).write.parquet(
            staging_path
        )
        self._files.move(
            staging_path,
            f"{self.path}/{first_version}-{last_version}{batch_id and '-' + quote(batch_id, safe='')}",
        )

    def _segments(self) -> list[_Segment]:
        matches = (
            (re.fullmatch(r"(\d+)-(\d+)-?(.*)", entry.name), entry.path)
            for entry in self._files.children(self.path)
        )
        return [
            _Segment(int(match[1]), int(match[2]), unquote(match[3]), path)
            for match, path in matches
            if match
        ]

    def _live(self) -> list[_Segment]:
        """Return the minimal set of segments that covers every version, oldest first."""
        live_segments: list[_Segment] = []
        for segment in sorted(self._segments(), key=lambda s: (s.first, -s.last)):
            if not live_segments or segment.first > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return create_local_dataframe(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *(escape_glob(segment.path) for segment in segments)
        )


class RunningTotals(KeyedTable):
    """A keyed table of running aggregates that applies each batch exactly once.

    The batch ID is part of the segment's folder name, so one rename both commits the rows and records the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combiners: Mapping[str, Callable[[Column, Column], Column]],
    ):
        """``combiners`` maps each value column to a commutative merge function. All other columns are keys."""
        keys = [
            name for name in StructType.fromDDL(schema).names if name not in combiners
        ]
        super().__init__(spark, path, schema, keys)
        self._combine = combiners

    def applied_batches(self) -> set[str]:
        markers = self._files.children(f"{self.path}/_applied")
        compacted_ids = {
            unquote(marker.name.removeprefix("batch-")) for marker in markers
        }
        return compacted_ids | {
            segment.batch for segment in self._segments() if segment.batch
        }

    def add(self, batch_id: str | int, totals_df: DataFrame) -> bool:
        """Merge ``totals_df``, which must have one row per key. Return False if the batch was already applied."""
        if batch_id == "":
            raise ValueError("a batch needs a name")
        if str(batch_id) in self.applied_batches():
            return False
        self._append(totals_df, str(batch_id))
        return True

    def _merged(self, df: DataFrame) -> DataFrame:
        def aggregate_column(name: str) -> Column:
            # The collected list has at most one value per segment.
            values = collect_list(name)
            combine = self._combine[name]
            return reduce(
                F.slice(values, 2, size(values)),
                get(values, 0),
                lambda acc, x: combine(acc, x),
            ).alias(name)

        return df.groupBy(*self.keys).agg(*map(aggregate_column, self._combine))

    def _compact(self, segments: Sequence[_Segment]) -> None:
        for batch_id in (segment.batch for segment in segments if segment.batch):
            self._files.touch(f"{self.path}/_applied/batch-{quote(batch_id, safe='')}")
        super()._compact(segments)


class BatchLog:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        path = self._path if batch_id is None else f"{self._path}/batch={batch_id}"
        return read_or_empty(self._spark, path, self._schema).select(
            *self._schema.names
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch to its partition and read it back."""
        partition_path = f"{self._path}/batch={batch_id}"
        df.to(self._schema).write.mode("overwrite").parquet(partition_path)
        return self._spark.read.schema(self._schema).parquet(partition_path)

"""Line-level deduplication of boilerplate such as menus and footers, implemented with DataFrame operations only.

The hashes of all lines seen so far are stored in sorted segments. A new batch is sort-merge anti-joined against them,
and the remaining rows form its own segment: the previously unseen lines, each with the document that retains it.
Occurrences in other documents are stored in ``repeats``, and ``tallies`` counts those documents for each line. A line
is common once its document count reaches a threshold. ``hashes`` and ``tallies`` are bucketed tables, so they are
read without a shuffle: adding or cleaning a batch shuffles only that batch's rows.

Segments use levelled compaction. Level 0 has one segment per recent batch. Each deeper level is a single segment, with
`LineIndex.ratio` times the capacity of the level above, and a full level is compacted into the next.

Texts are split on line feeds, so a null or empty text is one empty line. Lines are compared by 128 bits of their
SHA-256 hash, after trimming ASCII whitespace and lower-casing A-Z. A document is identified by its id and text:
duplicate rows are one document and get the same result, and different texts with the same id are different documents.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    left,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from arrivalcast.llm.frames import (
    STEP_SETTINGS,
    as_table,
    join_salted,
    unique_column_name,
    working_tables,
)
from arrivalcast.llm.text import doc_id, sanitized_text
from arrivalcast.operators.partitioning import get_shuffle_partitions, with_columns_once
from arrivalcast.storage.backstage import StagingArea
from arrivalcast.storage.files import FileSystem, escape_glob
from arrivalcast.storage.scratch import create_scratch_folder, session_settings
from arrivalcast.storage.tables import create_local_dataframe

_SORTED_TABLE_SCHEMAS = {
    "hashes": "hash binary, document struct<doc_id long, text_hash long>",
    "tallies": "hash binary, others long",
}
_REPEATS_SCHEMA = f"{_SORTED_TABLE_SCHEMAS['hashes']}, line int, batch long"
# Always use bucketed scans for segments, and let sort-merge joins reuse their ordering instead of sorting again.
_MERGE_SETTINGS = STEP_SETTINGS | {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class IndexSegment(NamedTuple):
    """A directory containing the new ``hashes``, ``repeats`` and ``tallies`` for batches ``first`` to ``last``."""

    first: int
    last: int
    buckets: int
    path: str


class LineIndex:
    """An incremental index of the lines in a corpus, stored at ``path``. Supports one writer at a time.

    A line is retained in the first batch that contains it, in the document with the largest id. Null ids sort lowest,
    and ties are broken by text hash. Each batch and each compaction is committed with a single rename.

    Attributes:
        buckets: number of buckets, and so tasks, per segment. An existing index keeps its original bucket count.
        ratio: number of segments that fill level 0, and the size ratio between consecutive levels.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None, ratio: int = 3
    ):
        if ratio < 2:
            raise ValueError("ratio must be at least 2")
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)
        self._backstage = StagingArea(spark, path)
        self.buckets = next(
            (segment.buckets for segment in self.runs()),
            buckets or get_shuffle_partitions(spark),
        )
        self.ratio = ratio

    def add(self, batch: int, lines: DataFrame) -> None:
        """Index the `hash_lines` output for a batch of new documents. ``lines`` is read twice.

        Batches are numbered from 0, like streaming batch ids. Adding is idempotent, so an interrupted job can be rerun.
        """
        next_batch = max((segment.last + 1 for segment in self.runs()), default=0)
        if batch > next_batch:
            raise ValueError(f"batch {next_batch} must be added before batch {batch}")
        self._compact()
        if batch == next_batch:
            with self._new_run(batch, batch) as segment:
                self._write_sorted(self.unseen(lines), segment, "hashes")
                duplicates = lines.join(
                    self._sorted(segment, "hashes"), ["hash", "document"], "left_anti"
                )
                duplicates.withColumn("batch", lit(batch).cast("long")).write.parquet(
                    f"{segment.path}/repeats"
                )
                doc_counts = (
                    self._repeats([segment])
                    .groupBy("hash")
                    .agg(count_distinct("document"))
                )
                self._write_sorted(doc_counts, segment, "tallies")
            self._compact()

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each ``hash`` in ``lines`` that is not yet indexed, with the ``document`` that would retain it."""
        candidates = (
            lines.groupBy("hash")
            .agg(F.max("document").alias("document"))
            .repartition(self.buckets, "hash")
        )
        segment_hashes = (
            self._sorted(segment, "hashes").hint("merge") for segment in self.runs()
        )
        return reduce(
            lambda acc, hashes: acc.join(hashes, "hash", "left_anti"),
            segment_hashes,
            candidates,
        )

    def clean(
        self, docs: DataFrame, min_documents: int = 3, batch: int | None = None
    ) -> DataFrame:
        """Remove lines found in at least ``min_documents`` indexed documents, except from the one that retains each.

        Args:
            batch: the single batch in which ``docs`` were added. Duplicate lines from other batches are skipped,
                but their documents still count towards ``min_documents``.

        Returns:
            All rows and columns, with ``n_lines`` (before cleaning) and ``n_dropped`` added or replaced. A text, even a
            null one, is unchanged if no lines are dropped, or if its document was never added or is not in ``batch``.
        """
        return self._cleaned(
            docs, min_documents, batch, partial(as_table, purpose="lost-lines")
        )

    def ingest(
        self,
        batch: int,
        docs: DataFrame,
        output: str,
        min_length: int = 20,
        min_documents: int = 3,
    ) -> None:
        """`add` a batch of documents, `clean` them, and write the result to the partition ``output/batch=<batch>``.

        The partition is committed atomically and never rewritten, so this is an exactly-once sink for ``foreachBatch``.
        Output is final: a line that becomes common later stays in the earlier batches. Any ``batch`` column in
        ``docs`` is replaced by the partition column. All scratch tables are dropped before returning.
        """
        fs = FileSystem(self._spark, output)
        staging_area = StagingArea(self._spark, output)
        if not fs.exists(partition_path := f"{output}/batch={batch}"):
            with working_tables(self._spark, "lines") as materialize:
                self.add(batch, materialize(hash_lines(docs, min_length)))
                cleaned_docs = self._cleaned(docs, min_documents, batch, materialize)
                staging_path = staging_area.stage()
                cleaned_docs.drop("batch").write.parquet(staging_path, mode="append")
            fs.move(staging_path, partition_path)
        staging_area.sweep()

    def common(self, lines: DataFrame, min_documents: int = 3) -> DataFrame:
        """Count the ``rows`` per ``hash`` in the indexed ``lines``, for hashes in at least ``min_documents`` documents."""
        counts = (
            lines.groupBy("hash")
            .agg(count("*").alias("rows"))
            .repartition(self.buckets, "hash")
        )
        counts = counts.withColumn("holders", lit(1))
        for segment in self.runs():
            joined = counts.join(
                self._sorted(segment, "tallies").hint("merge"), "hash", "left"
            )
            counts = joined.withColumn(
                "holders", col("holders") + zeroifnull("others")
            ).drop("others")
        return counts.filter(col("holders") >= min_documents).drop("holders")

    def runs(self) -> list[IndexSegment]:
        """Return the smallest set of stored segments that covers every batch, oldest first."""
        live_segments: list[IndexSegment] = []
        for segment in sorted(self._stored(), key=lambda s: (s.first, -s.last)):
            if not live_segments or segment.first > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _cleaned(
        self,
        docs: DataFrame,
        min_documents: int,
        batch: int | None,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        duplicates = self._repeats(
            [
                segment
                for segment in self.runs()
                if batch is None or segment.first <= batch <= segment.last
            ]
        )
        duplicates = (
            duplicates if batch is None else duplicates.filter(col("batch") == batch)
        )
        with session_settings(self._spark, _MERGE_SETTINGS):
            common_hashes = materialize(self.common(duplicates, min_documents))
        dropped_lines = join_salted(
            duplicates,
            common_hashes,
            "hash",
            "rows",
            xxhash64("document", "line"),
            "inner",
        )
        key_col, dropped_col, lines_col = (
            unique_column_name(docs, name) for name in ("document", "lost", "lines")
        )
        dropped_by_doc = dropped_lines.groupBy(col("document").alias(key_col)).agg(
            collect_set("line").alias(dropped_col)
        )

        joined = docs.withColumn(key_col, _document_key()).join(
            materialize(dropped_by_doc), key_col, "left"
        )
        retained_indices = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_col
        )
        cleaned_text = array_join(
            transform(retained_indices, lambda line_index: get(lines_col, line_index)),
            "\n",
        )
        output_columns = {
            "text": when(col(dropped_col).isNull(), col("text")).otherwise(
                cleaned_text
            ),
            "n_lines": size(lines_col).cast("long"),
            "n_dropped": zeroifnull(array_size(dropped_col)).cast("long"),
        }
        return (
            joined.withColumn(lines_col, _split_lines())
            .withColumns(output_columns)
            .drop(key_col, dropped_col, lines_col)
        )

    def _compact(self) -> None:
        """Merge any levels filled by the latest batch into the next level, and expire the superseded segments."""
        segments, capacity = self.runs(), self.ratio
        num_batches = segments[-1].last + 1 if segments else 1
        while num_batches % capacity == 0:
            capacity *= self.ratio
        to_merge = [
            segment
            for segment in segments
            if segment.first >= num_batches - num_batches % capacity
        ]
        if capacity > self.ratio and len(to_merge) > 1:
            with self._new_run(to_merge[0].first, to_merge[-1].last) as segment:
                self._write_sorted(self._united(to_merge, "hashes"), segment, "hashes")
                self._write_sorted(
                    self._united(to_merge, "tallies").groupBy("hash").sum("others"),
                    segment,
                    "tallies",
                )
                self._repeats(to_merge).write.parquet(f"{segment.path}/repeats")
        for segment in set(self._stored()) - set(self.runs()):
            self._backstage.retire(segment.path)
        self._backstage.sweep()

    @contextmanager
    def _new_run(self, first_batch: int, last_batch: int) -> Iterator[IndexSegment]:
        staging_path = self._backstage.stage()
        with session_settings(self._spark, _MERGE_SETTINGS):
            yield IndexSegment(first_batch, last_batch, self.buckets, staging_path)
        self._files.move(
            staging_path,
            f"{self._path}/batches-{first_batch}-{last_batch}-in-{self.buckets}",
        )

    def _stored(self) -> list[IndexSegment]:
        entries = self._files.children(self._path)
        matches = (
            (re.fullmatch(r"batches-(\d+)-(\d+)-in-(\d+)", entry.name), entry.path)
            for entry in entries
        )
        return [
            IndexSegment(*map(int, match.groups()), path)
            for match, path in matches
            if match
        ]

    def _write_sorted(self, df: DataFrame, segment: IndexSegment, table: str) -> None:
        with self._bucketed_table(segment, table) as name:
            df.repartition(self.buckets, "hash").write.insertInto(name)

    def _sorted(self, segment: IndexSegment, table: str) -> DataFrame:
        with self._bucketed_table(segment, table) as name:
            return self._spark.table(name)

    def _united(self, segments: list[IndexSegment], table: str) -> DataFrame:
        """Union ``table`` across segments. Spark unions filtered scans per bucket, but concatenates unfiltered ones."""
        return reduce(
            DataFrame.union,
            (
                self._sorted(segment, table).filter("hash is not null")
                for segment in segments
            ),
        )

    @contextmanager
    def _bucketed_table(self, segment: IndexSegment, table: str) -> Iterator[str]:
        """Temporarily register a table, since bucketing needs a catalog. It is external: dropping it keeps the files."""
        name = f"line_{table}_{uuid4().hex}"
        schema = _SORTED_TABLE_SCHEMAS[table]
        bucket_spec = (
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS"
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION ?",
            [f"{segment.path}/{table}"],
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def _repeats(self, segments: list[IndexSegment]) -> DataFrame:
        if not segments:
            return create_local_dataframe(self._spark, [], _REPEATS_SCHEMA)
        return self._spark.read.schema(_REPEATS_SCHEMA).parquet(
            *(f"{escape_glob(segment.path)}/repeats" for segment in segments)
        )


def hash_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return ``hash``, ``document`` and ``line`` number for lines of at least ``min_length`` code points once trimmed."""
    texts = docs.select(_document_key().alias("document"), "text")
    lines = texts.select("document", posexplode(_split_lines()).alias("line", "raw"))
    trimmed_lines = with_columns_once(
        lines, {"key": btrim("raw", lit(whitespace))}
    ).filter(length("key") >= min_length)
    # F.lower is much faster than F.translate, but would also change non-ASCII letters.
    is_ascii = length("key") == octet_length("key")
    lowercase_key = when(is_ascii, lower("key")).otherwise(
        translate("key", ascii_uppercase, ascii_lowercase)
    )
    return trimmed_lines.select(
        unhex(left(sha2(lowercase_key, 256), lit(32))).alias("hash"), "document", "line"
    )


def deduplicate_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Apply `LineIndex.clean` to a whole corpus, retaining each common line only in the document with the largest id.

    The texts are hashed once and added to a scratch index in ``batches`` descending id ranges. The number of batches
    does not affect the result; more batches make each shuffle smaller.
    """
    if batches < 1:
        raise ValueError("batches must be positive")
    spark = docs.sparkSession
    percentiles = [batch / batches for batch in range(batches)]
    id_bounds = (docs.agg(percentile_approx(doc_id(), percentiles)).first()[0] or [])[
        1:
    ]
    within_bound_flags = (
        coalesce(col("document.doc_id") <= bound, lit(True)).cast("int")
        for bound in id_bounds
    )
    index = LineIndex(spark, create_scratch_folder(spark, "line-index"))
    with working_tables(spark, "lines") as materialize:
        lines = materialize(
            hash_lines(docs, min_length).withColumn(
                "batch", sum(within_bound_flags, lit(0))
            )
        )
        for batch in range(len(id_bounds) + 1):
            index.add(batch, lines.filter(col("batch") == batch).drop("batch"))
    return index.clean(docs, min_documents)


def _document_key() -> Column:
    return struct(
        doc_id().alias("doc_id"), xxhash64(sanitized_text()).alias("text_hash")
    )


def _split_lines() -> Column:
    return split(sanitized_text(), "\n")

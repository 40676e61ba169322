"""Streaming ingestion of extract lines."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.operators.cleaning import clean_registrations
from arrivalcast.operators.deliveries import parse_lines
from arrivalcast.operators.partitioning import join_lookup
from arrivalcast.schemas import RAW_SCHEMA
from arrivalcast.settings import HistoryWindow
from arrivalcast.sources.warehouse import SCHEMAS
from arrivalcast.storage.scratch import cached
from arrivalcast.storage.tables import BatchLog
from arrivalcast.streaming.runner import start_query

_RAW_SCHEMA = f"line_id bigint, {RAW_SCHEMA}"
_CLEAN_SCHEMA = (
    "line_id bigint, source_file string, admit_type string, encounter_id string, patient_id string, "
    "hospital string, date date, hour int, shift int"
)


class ExtractIngest:
    """Appends each extract line exactly once to the ``raw`` table and, if valid, to the ``clean`` table.

    Lines with no matching file metadata yet are written to ``waiting`` and retried in each subsequent batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_file_metadata: Callable[[], DataFrame],
        sites: Sequence[str],
        admit_types: Mapping[str, str],
        window: HistoryWindow,
    ):
        """``read_file_metadata`` returns the current table of files and headers. It is called for every batch."""
        self._spark = spark
        self._folder = folder
        self._files = read_file_metadata
        self._sites = sites
        self._admit_types = admit_types
        self._window = window
        self.raw = BatchLog(spark, f"{folder}/raw", _RAW_SCHEMA)
        self.clean = BatchLog(spark, f"{folder}/clean", _CLEAN_SCHEMA)
        self.waiting = BatchLog(spark, f"{folder}/waiting", SCHEMAS["inbound_lines"])

    def start(self, lines_df: DataFrame, **trigger) -> StreamingQuery:
        return start_query(
            self._spark,
            lines_df.writeStream.foreachBatch(self.store_batch),
            self._folder,
            **trigger,
        )

    def store_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        pending_df = lines_df.unionByName(self.waiting.read(batch_id - 1))
        with cached(self._files()) as files_df:
            raw_df = self.raw.write(
                batch_id, parse_lines(files_df, pending_df, self._admit_types)
            )
            # Aggregate by file before the join to avoid shuffling all lines of a large file to one task.
            unmatched_df = (
                pending_df.groupBy("file_id")
                .count()
                .join(files_df, "file_id", "left_anti")
            )
            self.waiting.write(
                batch_id,
                join_lookup(pending_df, unmatched_df, "file_id", row_counts="count"),
            )
        # Clean the rows read back from the raw table so that lines are parsed only once.
        self.clean.write(
            batch_id, clean_registrations(raw_df, self._sites, self._window)
        )

    def summary(self) -> DataFrame:
        """Return raw and clean row counts, and the date range of the clean rows, for each file with ingested rows."""
        raw_stats_df = (
            self.raw.read()
            .groupBy("source_file", "admit_type")
            .agg(count("*").alias("raw_rows"))
        )
        clean_stats_df = (
            self.clean.read()
            .groupBy("source_file")
            .agg(
                count("*").alias("clean_rows"),
                F.min("date").alias("min_date"),
                F.max("date").alias("max_date"),
            )
        )
        return raw_stats_df.join(clean_stats_df, "source_file", "left").fillna(
            0, "clean_rows"
        )

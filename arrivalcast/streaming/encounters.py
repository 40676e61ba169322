"""Streaming deduplication and counting of encounters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.operators.cleaning import clean_registrations
from arrivalcast.settings import HistoryWindow
from arrivalcast.storage.tables import BatchLog
from arrivalcast.streaming.runner import start_query

_KEYS = ("hospital", "date", "encounter_id")
_SCHEMA = "hospital string, date date, encounter_id bigint"


class DistinctEncounters:
    """Deduplicates a stream of raw registrations to one row per encounter, however late duplicates arrive.

    The key is hospital, date and encounter ID. Rows with a null ID cannot be deduplicated, so each counts separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sites: Sequence[str],
        window: HistoryWindow,
    ):
        self._spark = spark
        self._folder = folder
        self._sites = sites
        self._window = window
        self._table = BatchLog(spark, f"{folder}/encounters", _SCHEMA)

    def start(self, registrations_df: DataFrame, **trigger) -> StreamingQuery:
        clean_df = clean_registrations(
            registrations_df, self._sites, self._window
        ).select(*_KEYS)
        has_id = col("encounter_id").isNotNull()
        encounters_df = _deduplicate_stream(clean_df.filter(has_id)).union(
            clean_df.filter(~has_id)
        )
        writer = encounters_df.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )
        return start_query(self._spark, writer, self._folder, **trigger)

    def store_batch(self, encounters_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_id, encounters_df)

    def read(self) -> DataFrame:
        return self._table.read()

    def daily_totals(self) -> DataFrame:
        """Return the total and null-ID encounter counts per hospital and date."""
        null_id_count = count_if(col("encounter_id").isNull())
        grouped = self.read().groupBy("hospital", "date")
        return grouped.agg(
            count("*").alias("encounters"), null_id_count.alias("unidentified")
        )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a row sent millions of times overloads one task. An
    aggregation combines duplicates before the shuffle. A row is new if it has been seen at only one batch timestamp.
    This is safe on replay because Spark reuses the batch's original timestamp.
    """
    timestamped_df = df.withColumn("batch_time", unix_millis(current_timestamp()))
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped_df.groupBy(*df.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

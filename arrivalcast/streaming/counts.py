"""Streaming hourly counts and surge alerts.

The state store holds one count per cell (hospital, date and hour). Partial aggregation before the shuffle prevents
skew from high-volume hospitals. Each batch emits the new totals for the cells it updated. Upserting a total is
idempotent, so batches are safe to replay.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.functions.bands import bounds, clip_at_zero
from arrivalcast.operators.cleaning import clean_registrations
from arrivalcast.operators.counts import cells, daily_counts, hourly_counts
from arrivalcast.operators.runs import get_effective_forecasts
from arrivalcast.schemas import CELL_KEYS, CELL_SCHEMA
from arrivalcast.settings import DEFAULT_POLICY, HistoryWindow, StaffingPolicy
from arrivalcast.storage.scratch import cached, materialize
from arrivalcast.storage.tables import KeyedTable
from arrivalcast.streaming.runner import start_query


class HourlyCounts:
    """Maintains arrival counts per hospital, date and hour from a stream of raw registrations."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sites: Sequence[str],
        window: HistoryWindow,
    ):
        self._folder = folder
        self._sites = sites
        self._window = window
        self._table = KeyedTable(
            spark, f"{folder}/counts", f"{CELL_SCHEMA}, n bigint", CELL_KEYS
        )

    def start(self, registrations_df: DataFrame, **trigger) -> StreamingQuery:
        counts_df = hourly_counts(
            clean_registrations(registrations_df, self._sites, self._window)
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )
        return start_query(
            registrations_df.sparkSession, writer, self._folder, **trigger
        )

    def store_batch(self, updated_counts_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(updated_counts_df)

    def read(self) -> DataFrame:
        return self._table.read()


class SurgeAlerts:
    """Writes an alert as soon as an hourly count exceeds the upper bound of its effective forecast."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forecast_hours: DataFrame,
        policy: StaffingPolicy = DEFAULT_POLICY,
    ):
        """``forecast_hours`` holds the forecasts of all runs by date and hour. It is read once, at construction."""
        self._folder = folder
        _, upper = bounds(col("pred_mean"), col("pred_sd"), policy.z)
        thresholds_df = get_effective_forecasts(forecast_hours, "hour").withColumn(
            "upper_bound", clip_at_zero(upper)
        )
        self._limits = materialize(
            thresholds_df.select(*CELL_KEYS, "run_date", "upper_bound")
        )
        schema = f"{CELL_SCHEMA}, n bigint, run_date date, upper_bound double"
        self._table = KeyedTable(spark, f"{folder}/alerts", schema, CELL_KEYS)

    def start(self, arrivals_df: DataFrame, **trigger) -> StreamingQuery:
        # Dates before the first forecast cannot trigger alerts. Aggregating by day keeps the state 24 times smaller.
        date_filter = col("date") >= lit(
            self._limits.agg(F.min("date")).first()[0] or date.max
        )
        counts_df = daily_counts(arrivals_df.filter(date_filter)).select(
            "hospital", "date", "hourly"
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )
        return start_query(arrivals_df.sparkSession, writer, self._folder, **trigger)

    def store_batch(self, updated_days_df: DataFrame, batch_id: int) -> None:
        with cached(updated_days_df):
            # Spark commits state only if the batch is fully consumed, and a join may stop reading early.
            updated_days_df.count()
            joined_df = cells(updated_days_df).join(self._limits, list(CELL_KEYS))
            self._table.upsert(joined_df.filter(col("n") > col("upper_bound")))

    def read(self) -> DataFrame:
        return self._table.read()

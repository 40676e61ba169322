"""Tables updated incrementally with each new delivery or run, without reprocessing history."""

from collections.abc import Sequence
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from arrivalcast.operators.cleaning import clean_registrations, filter_to_history_window
from arrivalcast.schemas import CELL_KEYS, CELL_SCHEMA
from arrivalcast.settings import ALL_TIME, HistoryWindow
from arrivalcast.storage.tables import KeyedTable, RunningTotals


class HourlyCountTable:
    """Arrival counts per hospital, date and hour, with the first and last received timestamps for each key."""

    def __init__(self, spark: SparkSession, path: str, sites: Sequence[str]):
        self._sites = sites
        self._totals = RunningTotals(
            spark,
            path,
            f"{CELL_SCHEMA}, n bigint, first_received timestamp_ntz, last_received timestamp_ntz",
            {"n": add, "first_received": least, "last_received": greatest},
        )

    def read(self, window: HistoryWindow) -> DataFrame:
        return filter_to_history_window(self._totals.read(), window)

    def merge(self, batch_id: str, registrations: DataFrame) -> bool:
        """Merge a batch of raw registrations under a unique ``batch_id``. Return False if it was already merged.

        Each batch is read only once, so rows are stored regardless of date and `read` applies the history window.
        """
        hourly_counts = (
            clean_registrations(registrations, self._sites, ALL_TIME)
            .filter(col("hour").isNotNull())
            .groupBy(*CELL_KEYS)
            .agg(
                count("*").alias("n"),
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
            )
        )
        return self._totals.add(batch_id, hourly_counts)


class CurrentForecastTable:
    """The latest forecast for each hospital, date and hour."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{CELL_SCHEMA}, run_date date, pred_mean double, pred_sd double, probs_log double"
        self._table = KeyedTable(spark, path, schema, CELL_KEYS, rank=col("run_date"))

    def read(self) -> DataFrame:
        return self._table.read()

    def offer(self, hours: DataFrame) -> None:
        """Upsert hourly forecasts from one or more runs. Replayed or older runs do not overwrite existing rows."""
        self._table.upsert(hours)

"""A persisted model table, refreshed incrementally by refitting only the hospitals whose counts changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    datediff,
    lit,
    struct,
    when,
    xxhash64,
)

from arrivalcast.models.fitting import MODEL_SCHEMA, fit_models
from arrivalcast.models.scoring import get_hourly_value
from arrivalcast.models.statistics import SUMMARY_SCHEMA, summarize_series
from arrivalcast.operators.counts import cells
from arrivalcast.settings import BY_HOSPITAL
from arrivalcast.solvers.series import READY
from arrivalcast.storage.scratch import materialize
from arrivalcast.storage.tables import KeyedTable


class ModelStore(KeyedTable):
    """One model row per hospital, with a ``fingerprint`` of its training cells and spline type."""

    def __init__(self, spark: SparkSession, path: str, smooth: str = "cubic"):
        schema = (
            f"hospital string, {SUMMARY_SCHEMA}, {MODEL_SCHEMA}, fingerprint bigint"
        )
        super().__init__(spark, path, schema, BY_HOSPITAL)
        self._smooth = smooth

    def refresh(self, days: DataFrame) -> DataFrame:
        """Fit and upsert models for new or changed hospitals in the materialised daily counts ``days``.

        Returns each hospital with cells and its ``action``: ``too_small``, ``new``, ``refit`` or ``kept``.
        Skips fitting and writing when nothing has changed.
        """
        fingerprint = bit_xor(
            when(col("total_n") > 0, xxhash64("date", "hourly", lit(self._smooth)))
        )
        current_df = summarize_series(days, fingerprint=fingerprint).filter(
            col("cells") > 0
        )
        stored_df = self.read().select(
            "hospital", struct("arrivals", "fingerprint").alias("before")
        )
        action = (
            when(col("status") != READY, "too_small")
            .when(col("before").isNull(), "new")
            .when(col("before") != struct("arrivals", "fingerprint"), "refit")
            .otherwise("kept")
        )
        actions_df = materialize(
            current_df.join(stored_df, "hospital", "left").withColumn("action", action)
        )
        changed_df = actions_df.filter(col("action").isin("new", "refit")).select(
            "hospital", "fingerprint"
        )
        if not changed_df.isEmpty():
            models = fit_models(
                days.join(changed_df, "hospital", "left_semi"), smooth=self._smooth
            )
            self.upsert(models.join(changed_df, "hospital"))
        return actions_df.select(
            "hospital", "action", "cells", col("arrivals").alias("total_n")
        )


def next_day_mean(
    days: DataFrame, models: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compute each model's mean for the day after its last cell, weighting each hour by its number of recent cells.

    The result is comparable with the mean count of those cells, which makes it a quick sanity check after a refit.
    """
    recent_df = days.join(models, "hospital").filter(
        datediff("last_cell_date", "date") < lookback_days
    )
    next_day_prediction = get_hourly_value("hour_mean") + col("daily_slope")
    return (
        cells(recent_df)
        .groupBy("hospital")
        .agg(avg(next_day_prediction).alias("next_day_mean"))
    )

"""Incrementally update each hospital's hour-of-day profile between model fits."""

from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, stack, zip_with
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.operators.counts import (
    daily_counts,
    explode_hourly_counts,
    filter_active_days,
)
from arrivalcast.storage.scratch import cached
from arrivalcast.storage.tables import RunningTotals
from arrivalcast.streaming.runner import start_query

_DAY_KEYS = ["hospital", "date"]
_DAY_SCHEMA = "hospital string, date date, hourly array<bigint>"
_PROFILE_SUMS = {
    "active_days": "bigint",
    "occupied_days": "bigint",
    "sum_n": "bigint",
    "sum_squares": "decimal(38,0)",
}


class HourProfile:
    """Streaming job that maintains occupancy, mean and standard deviation of arrivals per hospital and hour of day.

    Late-arriving rows change counts that are already aggregated, so the job also stores the daily counts. Each
    micro-batch subtracts the affected days' old values from the profile's integer sums and adds the new values.
    These two tables are the job's only state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._days = RunningTotals(
            spark, f"{folder}/days", _DAY_SCHEMA, {"hourly": _add_hourly_arrays}
        )
        sums_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _PROFILE_SUMS.items()
        )
        schema = f"hospital string, hour int, {sums_ddl}"
        self._profile = RunningTotals(
            spark, f"{folder}/profile", schema, dict.fromkeys(_PROFILE_SUMS, add)
        )

    def start(self, arrivals: DataFrame, **trigger) -> StreamingQuery:
        writer = arrivals.writeStream.foreachBatch(self.store_batch)
        return start_query(arrivals.sparkSession, writer, self._folder, **trigger)

    def store_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        with cached(
            filter_active_days(daily_counts(arrivals)).select(*_DAY_KEYS, "hourly")
        ) as batch_counts:
            # Safe to collect: one value per calendar day, regardless of the row count.
            dates = [day for (day,) in batch_counts.select("date").distinct().collect()]
            stored_counts = self._days.read(col("date").isin(dates))
            # Update the profile first: its deltas must be computed before the stored daily counts change.
            self._profile.add(
                batch_id, _compute_profile_deltas(stored_counts, batch_counts)
            )
            self._days.add(batch_id, batch_counts)

    def read(self) -> DataFrame:
        """Return one row per hospital and hour with arrivals. Mean and population stddev exclude zero counts."""
        occupied_days = col("occupied_days")
        total = col("sum_n").cast("decimal(19,0)")
        scaled_variance = occupied_days * col("sum_squares") - total * total
        return (
            self._profile.read()
            .filter(occupied_days > 0)
            .select(
                *("hospital", "hour", "occupied_days", "active_days"),
                (col("sum_n") / occupied_days).alias("mean_n"),
                (sqrt(scaled_variance) / occupied_days).alias("sd_n"),
            )
        )


def _compute_profile_deltas(
    stored_counts: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Return the updated days' new contribution to the profile sums minus their previous contribution."""
    joined = batch_counts.join(
        stored_counts.withColumnRenamed("hourly", "before"), _DAY_KEYS, "left"
    )
    before = col("before")
    increment = col("hourly")
    after = coalesce(_add_hourly_arrays(before, increment), increment)
    signed_counts = joined.select(
        "hospital",
        stack(lit(2), lit(1), after, lit(-1), before).alias("sign", "hourly"),
    )
    sign, n = col("sign"), col("n")
    return (
        explode_hourly_counts(signed_counts)
        .groupBy("hospital", "hour")
        .agg(
            F.sum(sign).alias("active_days"),
            F.sum(sign * (n > 0).cast("int")).alias("occupied_days"),
            F.sum(sign * n).alias("sum_n"),
            F.sum((sign * n).cast("decimal(18,0)") * n).alias("sum_squares"),
        )
    )


def _add_hourly_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)

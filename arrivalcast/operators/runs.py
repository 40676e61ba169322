"""Operators for forecasts stored by previous runs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    date_add,
    desc,
    lag,
    row_number,
    struct,
    unix_date,
    when,
)

from arrivalcast.functions.bands import round_half_even, staff_needed
from arrivalcast.functions.calendar import (
    CLOCK_SHIFT_STARTS,
    shift_for_clock_hour,
    hour_bit,
    shift_for_hour,
)
from arrivalcast.operators.staffing import shift_sum_terms
from arrivalcast.settings import DEFAULT_POLICY, StaffingPolicy

BY_RUN = ("run_date", "hospital")

# Round shift estimates before ranking so that ties do not depend on floating-point summation order.
_RANKING_DECIMALS = 6


@dataclass(frozen=True)
class StoredForecasts:
    """Forecast metadata and values, joined on ``forecast_id``. Both tables grow, so Spark picks the join strategy.

    Attributes:
        runs: one row per forecast, with ``run_date``, ``hospital``, ``start_date`` and ``last_date``.
        values: one row per forecast, ``diffdate`` and ``forecast_hour``, with ``pred_mean``, ``pred_sd`` and
            ``probs_log``.
    """

    runs: DataFrame
    values: DataFrame

    def hours(self) -> DataFrame:
        """Return all hourly forecasts with their run, hospital and calendar ``date``."""
        return self._dated(self.values).withColumnRenamed("forecast_hour", "hour")

    def shifts(self, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
        """Aggregate hours into reporting shifts. ``hour_bits`` is a bitmask of the hours in each shift."""
        return self._pooled(
            col("diffdate"), shift_for_hour(col("forecast_hour"), policy.shift_starts)
        )

    def worked_shifts(self) -> DataFrame:
        """Aggregate hours into worked shifts, assigning each overnight shift entirely to its start date."""
        clock_hour = col("forecast_hour") - 1
        after_midnight = (clock_hour < CLOCK_SHIFT_STARTS[0]).cast("int")
        return self._pooled(
            col("diffdate") - after_midnight, shift_for_clock_hour(clock_hour)
        )

    def _pooled(self, diffdate: Column, shift: Column) -> DataFrame:
        sum_terms = shift_sum_terms()
        # Pre-aggregating by forecast_id reduces the join input to an eighth of the rows.
        per_forecast = self.values.groupBy(
            "forecast_id", diffdate.alias("diffdate"), shift.alias("shift")
        ).agg(
            *(F.sum(value).alias(name) for name, value in sum_terms.items()),
            bit_or(hour_bit(col("forecast_hour"))).alias("hour_bits"),
        )
        return (
            self._dated(per_forecast)
            .groupBy(*BY_RUN, "date", "shift")
            .agg(
                *(F.sum(name).alias(name) for name in sum_terms),
                bit_or("hour_bits").alias("hour_bits"),
            )
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.join(self.runs, "forecast_id").withColumn(
            "date", date_add("start_date", "diffdate")
        )


def get_effective_forecasts(forecasts: DataFrame, period: str) -> DataFrame:
    """Return the latest forecast made on or before each date, per hospital and ``period`` (hour or shift)."""
    newest_first = Window.partitionBy("hospital", "date", period).orderBy(
        desc("run_date")
    )
    eligible = forecasts.filter(col("run_date") <= col("date"))
    return (
        eligible.withColumn("age", row_number().over(newest_first))
        .filter(col("age") == 1)
        .drop("age")
    )


def peak_shifts(
    shifts: DataFrame, count: int = 5, policy: StaffingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ``count`` busiest shifts in each hospital's latest forecast. Ties go to the earlier shift."""
    estimate = col("shift_estimate")
    # Ordering by run date first lets a single top-k, applied before the shuffle, also find the latest run.
    rank_window = Window.partitionBy("hospital").orderBy(
        desc("run_date"),
        round_half_even(estimate, _RANKING_DECIMALS).desc(),
        "date",
        "shift",
    )
    top_shifts = shifts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= count
    )
    return (
        top_shifts.withColumn(
            "newest_run", F.max("run_date").over(Window.partitionBy("hospital"))
        )
        .filter(col("run_date") == col("newest_run"))
        .select("hospital", "place", "run_date", "date", "shift", "shift_estimate")
        .withColumn("staff_needed_mean", staff_needed(estimate, policy.rate))
    )


def compute_revisions(hours: DataFrame) -> DataFrame:
    """Compute the change in each hospital's forecast since its previous run, over the hours both runs cover.

    To avoid a self-join, a window compares each hour with its most recent earlier forecast. The differences are
    aggregated per pair of runs, and only pairs of consecutive runs are kept.
    """
    hour_window = Window.partitionBy("hospital", "date", "hour").orderBy("run_date")
    changes = hours.select(
        *BY_RUN,
        lag("run_date").over(hour_window).alias("compared_run"),
        (col("pred_mean") - lag("pred_mean").over(hour_window)).alias("change"),
    )
    change_stats = struct(
        F.count("*").alias("shared_hours"),
        avg("change").alias("mean_change"),
        avg(F.abs("change")).alias("mean_abs_change"),
        F.max(F.abs("change")).alias("max_abs_change"),
    )
    run_pairs = changes.groupBy(*BY_RUN, "compared_run").agg(
        change_stats.alias("movement")
    )
    run_window = Window.partitionBy("hospital").orderBy(unix_date("run_date"))
    previous_run = F.max("run_date").over(
        run_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    consecutive_run_stats = when(
        col("compared_run") == col("previous_run"), col("movement")
    )
    return (
        run_pairs.withColumn("previous_run", previous_run)
        .filter(col("previous_run").isNotNull())
        .groupBy("hospital", "run_date", "previous_run")
        .agg(F.max(consecutive_run_stats).alias("movement"))
        .select("hospital", "run_date", "previous_run", "movement.*")
        .fillna(0, "shared_hours")
    )

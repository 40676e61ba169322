"""Evaluate stored forecasts against actuals.

``day_counts`` is the output of `arrivalcast.operators.counts.daily_counts`, so arrivals are aggregated before
the join and each forecast row matches at most one row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_get,
    col,
    count,
    datediff,
    element_at,
    floor,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from arrivalcast.functions.calendar import all_hours, week_number
from arrivalcast.operators.counts import filter_active_days
from arrivalcast.operators.runs import get_effective_forecasts
from arrivalcast.operators.staffing import filter_future_hours, shift_bounds
from arrivalcast.settings import DEFAULT_POLICY, StaffingPolicy


def evaluate_forecast_accuracy(
    hourly_forecasts: DataFrame,
    day_counts: DataFrame,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute bias, MAE, RMSE and prediction interval coverage per hospital and lead week.

    Hours with no arrivals are not scored, because the forecast mean is conditional on at least one arrival.
    """
    error = col("pred_mean") - col("n")
    return (
        _join_actuals(hourly_forecasts, day_counts)
        .filter(col("n") > 0)
        .groupBy(
            "hospital", week_number(datediff("date", "last_date")).alias("lead_week")
        )
        .agg(
            count("*").alias("hours"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg((F.abs(error) <= policy.z * col("pred_sd")).cast("int")).alias(
                "coverage"
            ),
        )
    )


def evaluate_occupancy_calibration(
    hourly_forecasts: DataFrame, day_counts: DataFrame, num_buckets: int = 10
) -> DataFrame:
    """Compute the observed occupancy rate and Brier score per run and forecast probability bucket."""
    probability = col("probs_log")
    outcome = (col("n") > 0).cast("int")
    bucket = least(floor(probability * num_buckets), lit(num_buckets - 1)).cast("int")
    return (
        _join_actuals(hourly_forecasts, day_counts)
        .groupBy("run_date", bucket.alias("bucket"))
        .agg(
            count("*").alias("hours"),
            avg(probability).alias("mean_probability"),
            avg(outcome).alias("occupied_share"),
            avg((probability - outcome) * (probability - outcome)).alias("brier"),
        )
    )


def evaluate_staffing_shortfall(
    shift_forecasts: DataFrame,
    day_counts: DataFrame,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare planned staffing for each past shift with the staffing required by its actual arrivals.

    A shift is past if the hospital has a cell on or after its date. Only hours covered by the plan are counted.
    """
    # The full join keeps days with no plan, giving each hospital's last cell date without recounting arrivals.
    joined = get_effective_forecasts(shift_forecasts, "shift").join(
        filter_active_days(day_counts), ["hospital", "date"], "full"
    )
    last_cell_date = F.max(when(col("hourly").isNotNull(), col("date"))).over(
        Window.partitionBy("hospital")
    )
    actual_arrivals = aggregate(
        all_hours(),
        lit(0).cast("bigint"),
        lambda acc, hour: acc + bit_get("hour_bits", hour) * element_at("hourly", hour),
    )
    return (
        joined.withColumns(
            {"actual": zeroifnull(actual_arrivals), "last_cell_date": last_cell_date}
        )
        .filter(col("run_date").isNotNull() & (col("date") <= col("last_cell_date")))
        .select(
            *("hospital", "date", "shift", "run_date", "actual"),
            (col("shift_estimate") / policy.rate).alias("staff_planned"),
            (col("actual") / policy.rate).alias("staff_actual"),
            (col("actual") > shift_bounds(policy)[1]).alias("over_band"),
        )
    )


def _join_actuals(hourly_forecasts: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Inner join out-of-sample forecasts to their hospital's active days and add each hour's actual count ``n``."""
    joined = filter_future_hours(hourly_forecasts).join(
        filter_active_days(day_counts), ["hospital", "date"]
    )
    return joined.withColumn("n", element_at("hourly", col("hour")))

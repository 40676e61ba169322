"""Compute staffing requirements from hourly forecasts.

``hours`` has ``date``, ``hour``, ``pred_mean``, ``pred_sd`` and ``probs_log``, whether newly scored or
stored. ``keys`` are the columns that identify one forecast. Staffing uses the mean *conditional on an arrival*, so
it is overestimated in low-volume hours; `compute_occupancy_adjusted_staffing` quantifies the bias.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, greatest, lit, sqrt

from arrivalcast.functions.bands import (
    bounds,
    apply_hurdle_probability,
    clip_at_zero,
    normal_prediction_interval,
    staff_needed,
)
from arrivalcast.functions.calendar import shift_for_hour, year_and_week
from arrivalcast.settings import BY_HOSPITAL, DEFAULT_POLICY, StaffingPolicy

STAFF_COLUMNS = ("staff_needed_mean", "staff_needed_lower", "staff_needed_upper")
HOURLY_COLUMNS = (
    "encounter_estimate",
    "encounter_lower_boundary",
    "encounter_upper_boundary",
)
SHIFT_COLUMNS = ("shift_estimate", "shift_lower_boundary", "shift_upper_boundary")


def with_bands(hours: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add each hour's shift and prediction interval, plus the mean and interval weighted by arrival probability."""
    mean = col("pred_mean")
    return (
        hours.withColumns(normal_prediction_interval(mean, col("pred_sd"), policy.z))
        .withColumns(
            apply_hurdle_probability(
                col("probs_log"), mean, col("q_lower"), col("q_upper")
            )
        )
        .withColumn("shift", shift_for_hour(col("hour"), policy.shift_starts))
    )


def filter_future_hours(hours: DataFrame) -> DataFrame:
    """Keep the hours after ``last_date``, the last date with any data for the hospital."""
    return hours.filter(col("date") > col("last_date"))


def model_output(
    hours: DataFrame,
    keys: Sequence[str] = BY_HOSPITAL,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return all model outputs for future hours, unrounded."""
    return with_bands(filter_future_hours(hours), policy).select(
        *(
            "hour",
            *keys,
            "date",
            "pred_mean",
            "pred_sd",
            "probs_log",
            "q_lower",
            "q_upper",
        ),
        *("shift", "mixed_n", "upper_mixed", "lower_mixed"),
    )


def sort_for_report(hours: DataFrame, keys: Sequence[str] = BY_HOSPITAL) -> DataFrame:
    return hours.orderBy(*keys, "date", "hour")


def build_hourly_report(
    hours: DataFrame,
    keys: Sequence[str] = BY_HOSPITAL,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return encounter and staffing estimates for each hour, clipped at zero."""
    mean = col("pred_mean")
    encounters = [
        clip_at_zero(value) for value in (mean, *bounds(mean, col("pred_sd"), policy.z))
    ]
    return hours.select(
        "date",
        *keys,
        "hour",
        *_report_columns(HOURLY_COLUMNS, encounters, policy.hourly_rate),
    )


def build_weekly_report(
    hourly_report: DataFrame, keys: Sequence[str] = BY_HOSPITAL
) -> DataFrame:
    """Sum `build_hourly_report` by week. Summed bounds assume perfectly correlated errors, so they are very wide."""
    return hourly_report.groupBy(*keys, *year_and_week(col("date"))).agg(
        count("*").cast("int").alias("hours"),
        F.sum("encounter_lower_boundary").alias("total_lower_bound"),
        F.sum("encounter_estimate").alias("total"),
        F.sum("encounter_upper_boundary").alias("total_upper_bound"),
    )


def shift_sum_terms() -> dict[str, Column]:
    """Return the hourly expressions to sum per shift. Hours are treated as independent normals, so variances add."""
    mean = col("pred_mean")
    sd = col("pred_sd")
    probability = col("probs_log")
    return {
        "hours": lit(1),
        "shift_estimate": mean,
        "variance": sd * sd,
        "mixed_estimate": probability * mean,
        "empty_hours": 1 - probability,
    }


def aggregate_shifts(
    hours: DataFrame,
    keys: Sequence[str] = BY_HOSPITAL,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Sum `shift_sum_terms` per date and shift. Shift 3 covers the first and last hours of the same calendar date."""
    shift = shift_for_hour(col("hour"), policy.shift_starts).alias("shift")
    return hours.groupBy(*keys, "date", shift).agg(
        *(F.sum(value).alias(name) for name, value in shift_sum_terms().items())
    )


def shift_bounds(policy: StaffingPolicy = DEFAULT_POLICY) -> tuple[Column, Column]:
    """Return the lower and upper prediction bounds of an aggregated shift."""
    return bounds(col("shift_estimate"), sqrt("variance"), policy.z)


def build_shift_report(
    shifts: DataFrame,
    keys: Sequence[str] = BY_HOSPITAL,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return encounters and staffing per shift. Values are not clipped, so a downward trend can make them negative."""
    encounters = [col("shift_estimate"), *shift_bounds(policy)]
    return shifts.select(
        "date", *keys, "shift", *_report_columns(SHIFT_COLUMNS, encounters, policy.rate)
    )


def compute_occupancy_adjusted_staffing(
    shifts: DataFrame,
    keys: Sequence[str] = BY_HOSPITAL,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each shift's reported staffing alongside its staffing adjusted for hours with no arrivals."""
    return shifts.select(
        *(*keys, "date", "shift", "shift_estimate", "mixed_estimate", "empty_hours"),
        staff_needed(col("shift_estimate"), policy.rate).alias("staff_needed_mean"),
        staff_needed(col("mixed_estimate"), policy.rate).alias("staff_needed_mixed"),
    )


def compute_rate_scenarios(
    shifts: DataFrame,
    rates: Sequence[int],
    keys: Sequence[str] = BY_HOSPITAL,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the person-shifts each forecast requires at each of ``rates``, rounding headcount up per shift."""

    def headcount(encounters: Column) -> Column:
        return greatest(ceil(encounters / col("rate")), lit(0))

    upper_headcount = headcount(shift_bounds(policy)[1])
    return (
        shifts.withColumn("rate", explode(lit(list(rates))))
        .groupBy(*keys, "rate")
        .agg(
            count("*").alias("shifts"),
            F.sum(headcount(col("shift_estimate"))).alias("person_shifts_mean"),
            F.sum(upper_headcount).alias("person_shifts_upper"),
            F.max(upper_headcount).alias("peak_people"),
        )
    )


def compute_network_staffing(
    shifts: DataFrame, keys: Sequence[str] = (), policy: StaffingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute staffing per shift across all hospitals, with a pooled reserve and with per-hospital reserves.

    Args:
        shifts: aggregated shifts, one row per hospital for each combination of ``keys``, date and shift.
    """
    lower, upper = shift_bounds(policy)
    totals = shifts.groupBy(*keys, "date", "shift").agg(
        count("*").alias("hospitals"),
        F.sum("shift_estimate").alias("shift_estimate"),
        F.sum("variance").alias("variance"),
        F.sum(upper).alias("separate_uppers"),
    )
    return totals.select(
        *(*keys, "date", "shift", "hospitals", "shift_estimate"),
        (col("shift_estimate") / policy.rate).alias("staff_mean"),
        (lower / policy.rate).alias("staff_lower_pooled"),
        (upper / policy.rate).alias("staff_upper_pooled"),
        (col("separate_uppers") / policy.rate).alias("staff_upper_separate"),
    )


def _report_columns(
    names: Sequence[str], encounters: Sequence[Column], rate: float
) -> list[Column]:
    values = [*encounters, *(staff_needed(value, rate) for value in encounters)]
    return [
        value.alias(name)
        for name, value in zip((*names, *STAFF_COLUMNS), values, strict=True)
    ]

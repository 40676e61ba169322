"""Compute predictions from a model table using native column expressions in the JVM.

Forecast rows are exploded from each model row within its partition, so they need no join or shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    element_at,
    get,
    greatest,
    least,
    lit,
    when,
)

from arrivalcast.functions.splines import evaluate_spline
from arrivalcast.models.fitting import fitted
from arrivalcast.operators.counts import cells
from arrivalcast.operators.horizon import (
    explode_horizon_days,
    explode_period_days,
    explode_hours,
)
from arrivalcast.operators.partitioning import get_shuffle_partitions, spread
from arrivalcast.operators.staffing import with_bands
from arrivalcast.settings import (
    BY_HOSPITAL,
    DEFAULT_POLICY,
    HORIZON_DAYS,
    StaffingPolicy,
)

PREDICTION_COLUMNS = (
    *("date", "hour", "diffdate", "getx", "pred_mean", "pred_sd", "probs_log"),
    *("q_lower", "q_upper", "mixed_n", "upper_mixed", "lower_mixed", "shift"),
)


def get_hourly_value(array_column: str) -> Column:
    """Return the element of one of the model's ``hour_*`` arrays at the row's ``hour``."""
    return element_at(array_column, col("hour"))


def score_volume(grid: DataFrame) -> DataFrame:
    """Add ``days_ahead``, ``pred_mean`` and ``pred_sd`` to model rows that have a ``date`` and an ``hour``."""
    days_ahead = datediff("date", "last_cell_date")
    day_index = datediff("date", "first_cell_date")
    trend_by_day = col("trend_by_day")
    thin_plate_trend = get(trend_by_day, greatest(day_index, lit(0)) + 1) + least(
        day_index, lit(0)
    ) * (trend_by_day[1] - trend_by_day[0])
    historical_trend = evaluate_spline(col("trend"), day_index / col("span"))
    if "trend_by_day" in grid.columns:
        historical_trend = coalesce(historical_trend, thin_plate_trend)
    trend = when(days_ahead >= 0, days_ahead * col("daily_slope")).otherwise(
        historical_trend
    )
    return grid.withColumns(
        {
            "days_ahead": days_ahead,
            "pred_mean": get_hourly_value("hour_mean") + trend,
            "pred_sd": get_hourly_value("hour_sd"),
        }
    )


def score_occupancy(grid: DataFrame) -> DataFrame:
    """Add ``probs_log`` to model rows that have an ``hour``. Despite its name it is a plain probability."""
    return grid.withColumn("probs_log", get_hourly_value("hour_probability"))


def score_horizon(
    models: DataFrame,
    series: Sequence[str] = BY_HOSPITAL,
    horizon: int = HORIZON_DAYS,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return hourly `PREDICTION_COLUMNS` and ``last_date`` for ``horizon`` days after each fitted series' last cell."""
    grid = explode_hours(
        explode_horizon_days(_repartition_by_series_range(models, series), horizon)
    )
    scored_df = with_bands(score_occupancy(score_volume(grid)), policy)
    return scored_df.select(*series, *PREDICTION_COLUMNS, "last_date")


def score_period(
    models: DataFrame,
    start_date: date,
    end_date: date,
    series: Sequence[str] = BY_HOSPITAL,
) -> DataFrame:
    """Return predictions for every fitted series from ``start_date`` to ``end_date``, inclusive."""
    grid = explode_hours(
        explode_period_days(
            _repartition_by_series_range(models, series), start_date, end_date
        )
    )
    scored_df = score_occupancy(score_volume(grid))
    return scored_df.select(
        *series, "date", "hour", "days_ahead", "pred_mean", "pred_sd", "probs_log"
    )


def score_cells(
    days: DataFrame, models: DataFrame, series: Sequence[str] = BY_HOSPITAL
) -> DataFrame:
    """Return the cells of ``days`` that have a fitted volume model, with the model's columns and predictions."""
    joined_df = spread(days, series).join(
        fitted(models).hint("shuffle_hash"), list(series)
    )
    return score_volume(cells(joined_df))


def _repartition_by_series_range(models: DataFrame, series: Sequence[str]) -> DataFrame:
    """Range-partition the fitted models evenly by series.

    Grouping or sorting the predictions by series then needs no shuffle. Sampling the range boundaries takes an
    extra pass, so ``models`` should be a materialised table rather than a lazily evaluated fit.
    """
    return fitted(models).repartitionByRange(
        get_shuffle_partitions(models.sparkSession), *series
    )

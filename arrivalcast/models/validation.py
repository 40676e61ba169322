"""Backtesting and diagnostics for the fitted models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    greatest,
    lit,
    weekday,
    when,
    zip_with,
)

from arrivalcast.models.fitting import converged, fit_volume, fitted
from arrivalcast.models.scoring import get_hourly_value, score_cells
from arrivalcast.operators.counts import filter_active_days
from arrivalcast.settings import (
    BY_HOSPITAL,
    DEFAULT_POLICY,
    HORIZON_DAYS,
    HOURS,
    StaffingPolicy,
)
from arrivalcast.solvers.series import FITTED
from arrivalcast.solvers.volume import SD_FLOOR
from arrivalcast.storage.scratch import materialize

_VOLUME_TERMS = ("trend", "hour", "spread")
_SHORT_HISTORY_DAYS = 56
_STALE_AFTER_DAYS = 7


def rolling_backtest(
    day_counts: DataFrame,
    origins: Sequence[date],
    test_days: int = 14,
    policy: StaffingPolicy = DEFAULT_POLICY,
    smooth: str = "cubic",
) -> DataFrame:
    """Train the volume model on the days before each origin and evaluate it on the ``test_days`` starting there.

    ``baseline_mae`` is the error of predicting each hour's training mean. Arrivals are counted once, and all
    origins are fitted as separate series in a single query plan.
    """
    series_keys = ("origin", "hospital")
    folds = materialize(filter_active_days(day_counts)).withColumn(
        "origin", explode(lit(sorted(set(origins))))
    )
    days_since_origin = datediff("date", "origin")
    models = fit_volume(folds.filter(days_since_origin < 0), series_keys, smooth)
    abs_error = F.abs(col("n") - col("pred_mean"))
    return (
        score_cells(
            folds.filter(days_since_origin.between(0, test_days - 1)),
            models,
            series_keys,
        )
        .groupBy(*series_keys)
        .agg(
            F.max("cells").alias("train_cells"),
            count("*").alias("test_cells"),
            F.sum("n").alias("actual"),
            F.sum("pred_mean").alias("predicted"),
            avg(abs_error).alias("mae"),
            avg((abs_error <= policy.z * col("pred_sd")).cast("int")).alias("coverage"),
            avg(F.abs(col("n") - get_hourly_value("hour_average"))).alias(
                "baseline_mae"
            ),
        )
    )


def fit_diagnostics(
    models: DataFrame,
    as_of: date,
    series_keys: Sequence[str] = BY_HOSPITAL,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return convergence, smoothing parameters, effective degrees of freedom and ``warnings`` for each series.

    These warnings set ``hold_back``, because the forecast should not be used as is:

    * ``not_fitted``, ``not_converged``;
    * ``short_history``: the trend is fitted on fewer than eight weeks of dates;
    * ``stale``: the last cell is over a week before ``as_of``, so the hospital may have closed;
    * ``falls_below_zero``, ``more_than_doubles``: the daily mean does so by the end of the horizon.

    These warnings are informational:

    * ``unseen_hours``: some hours never had an arrival, so their mean and standard deviation are extrapolated;
    * ``collapsed_band``: some hours always had the same count, so their prediction interval has near-zero width.
    """
    last_mean = aggregate("hour_mean", lit(0.0), lambda acc, mean: acc + mean) / len(
        HOURS
    )
    drift = col("daily_slope") * horizon
    blocking_checks = {
        "not_fitted": col("status") != FITTED,
        "not_converged": ~converged(),
        "short_history": col("dates") < _SHORT_HISTORY_DAYS,
        "stale": datediff(lit(as_of), "last_cell_date") > _STALE_AFTER_DAYS,
        "falls_below_zero": last_mean + drift < 0,
        "more_than_doubles": drift > F.abs(last_mean),
    }
    info_checks = {
        "unseen_hours": col("hours") < len(HOURS),
        "collapsed_band": array_min("hour_sd") < 2 * SD_FLOOR,
    }
    return models.select(
        *(*series_keys, "status", "cells", "dates", "hours", "last_cell_date"),
        converged().alias("converged"),
        col("volume_fit.steps").alias("smoothing_steps"),
        *(
            col("volume_fit.smoothing")[i].alias(f"{term}_smoothing")
            for i, term in enumerate(_VOLUME_TERMS)
        ),
        col("occupancy_fit.smoothing").alias("occupancy_smoothing"),
        *(
            col("volume_fit.edf")[i].alias(f"{term}_edf")
            for i, term in enumerate(_VOLUME_TERMS)
        ),
        col("occupancy_fit.edf").alias("occupancy_edf"),
        last_mean.alias("last_mean"),
        (last_mean + drift).alias("horizon_mean"),
        concat_ws(
            ",",
            *(
                when(cond, name)
                for name, cond in (blocking_checks | info_checks).items()
            ),
        ).alias("warnings"),
        greatest(*blocking_checks.values()).alias("hold_back"),
    )


def weekday_residuals(
    day_counts: DataFrame, models: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise volume model residuals by hospital and ``weekday``, from 1 (Monday) to 7.

    The model has no weekday term, so it plans the same staff for every day of the week. ``staff_shortfall`` is
    the resulting average understaffing per hour; a negative value means overstaffing.
    """
    residual = col("n") - col("pred_mean")
    return (
        score_cells(day_counts, models)
        .groupBy("hospital", (weekday("date") + 1).alias("weekday"))
        .agg(
            count("*").alias("cells"),
            F.sum("n").alias("actual"),
            F.sum("pred_mean").alias("predicted"),
            (avg(residual) / policy.hourly_rate).alias("staff_shortfall"),
            avg((residual > policy.z * col("pred_sd")).cast("int")).alias(
                "share_over_band"
            ),
        )
    )


def compare_models(
    first_models: DataFrame, second_models: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the maximum absolute difference between hourly forecasts for each hospital fitted in both tables.

    Means are linear in the date, so the differences on the first and last forecast day bound those in between.
    """

    def max_abs_diff(array_column: str, offset: Column | int = 0) -> Column:
        diffs = zip_with(
            f"first.{array_column}",
            f"second.{array_column}",
            lambda x, y: F.abs(x - y + offset),
        )
        return array_max(diffs)

    slope_diff = col("first.daily_slope") - col("second.daily_slope")
    joined = (
        fitted(first_models)
        .alias("first")
        .join(fitted(second_models).alias("second"), "hospital")
    )
    return joined.select(
        "hospital",
        "first.cells",
        max_abs_diff("hour_mean", slope_diff).alias("first_day_mean_gap"),
        max_abs_diff("hour_mean", slope_diff * horizon).alias("last_day_mean_gap"),
        max_abs_diff("hour_sd").alias("sd_gap"),
        max_abs_diff("hour_probability").alias("probability_gap"),
    )

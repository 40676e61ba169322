"""Queries that fit the arrival models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arrivalcast.functions.bands import normal_prediction_interval, round_half_even
from arrivalcast.models import features, fitting, scoring, validation
from arrivalcast.models.scoring import get_hourly_value
from arrivalcast.models.store import ModelStore, next_day_mean
from arrivalcast.operators import staffing
from arrivalcast.operators.counts import daily_counts
from arrivalcast.operators.horizon import explode_horizon_days, explode_hours
from arrivalcast.plans import forecast, refits
from arrivalcast.queries.inputs import (
    AS_OF,
    MAIN_HOSPITAL,
    load_daily_counts,
    load_clean_events,
    load_stored_forecasts,
)
from arrivalcast.settings import DEFAULT_POLICY
from arrivalcast.sources.warehouse import Warehouse
from arrivalcast.storage.scratch import materialize, create_scratch_folder

BACKTEST_ORIGINS = (date(2017, 12, 4), date(2018, 1, 8), date(2018, 2, 12))
FIXED_SMOOTHING = 0.001
SMOOTHING_EXPONENTS = range(-6, 2)

_FITTED_CELL = ("hospital", "date", "hour", "n", "pred_mean", "pred_sd")


def forecast_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one year of hourly arrivals for every hospital whose models can be fitted."""
    return forecast.forecast_sites(
        Warehouse(spark, data_dir).arrivals()
    ).predictions.drop("last_date")


def thin_plate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `forecast_sites` with thin-plate splines, the default in single-node GAM software, to ease migration."""
    arrivals = Warehouse(spark, data_dir).arrivals()
    return forecast.forecast_sites(arrivals, smooth="thin_plate").predictions.drop(
        "last_date"
    )


def forecast_one_site(
    spark: SparkSession, data_dir: str, hospital: str = MAIN_HOSPITAL
) -> DataFrame:
    """Return one hospital's counts and predictions, with ``kind`` set to ``observed`` or ``forecast``."""
    return forecast.forecast_site(
        hospital, Warehouse(spark, data_dir).arrivals()
    ).timeline()


def forecast_by_admit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one year of shift volumes with a separate model per hospital and admission type."""
    series_keys = ("hospital", "admit_type")
    predictions = forecast.forecast_sites(
        Warehouse(spark, data_dir).arrivals(), series=series_keys
    ).predictions
    shifts = staffing.compute_occupancy_adjusted_staffing(
        staffing.aggregate_shifts(predictions, series_keys), series_keys
    )
    expected_arrivals = col("mixed_estimate").alias("expected_arrivals")
    return shifts.select(
        *series_keys,
        "date",
        "shift",
        "shift_estimate",
        expected_arrivals,
        "staff_needed_mean",
    )


def fit_volume(spark: SparkSession, data_dir: str, smooth: str = "cubic") -> DataFrame:
    """Fit each hospital's volume model and return the hourly mean, slope and SD for the first forecast day."""
    models = forecast.save_models(
        fitting.fit_volume(load_daily_counts(spark, data_dir), smooth=smooth)
    )
    first_day_df = scoring.score_volume(
        explode_hours(explode_horizon_days(fitting.fitted(models), 1))
    )
    cell_count = get_hourly_value("hour_cells").alias("cells")
    return first_day_df.select(
        "hospital", "hour", cell_count, "pred_mean", "daily_slope", "pred_sd"
    )


def fit_occupancy(
    spark: SparkSession, data_dir: str, smooth: str = "cubic"
) -> DataFrame:
    """Fit each hospital's occupancy model and return smoothed hourly arrival probabilities with training counts."""
    models = forecast.save_models(
        fitting.fit_occupancy(load_daily_counts(spark, data_dir), smooth=smooth)
    )
    return _occupancy_curves(fitting.fitted(models))


def fitted_history(
    spark: SparkSession, data_dir: str, smooth: str = "cubic"
) -> DataFrame:
    """Return each observed hourly count with the mean and prediction interval from its hospital's volume model."""
    daily_df = materialize(load_daily_counts(spark, data_dir))
    scored_df = scoring.score_cells(
        daily_df, fitting.fit_volume(daily_df, smooth=smooth)
    ).select(*_FITTED_CELL)
    return scored_df.withColumns(
        normal_prediction_interval(col("pred_mean"), col("pred_sd"), DEFAULT_POLICY.z)
    )


def fit_diagnostics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each hospital's model convergence, smoothness and warnings, and whether to withhold its forecast."""
    return validation.fit_diagnostics(
        fitting.fit_models(load_daily_counts(spark, data_dir)), as_of
    )


def weekday_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's staffing shortfall or surplus by weekday, an effect the volume model omits."""
    daily_df = materialize(load_daily_counts(spark, data_dir))
    return validation.weekday_residuals(daily_df, fitting.fit_volume(daily_df))


def smooth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's cubic and thin-plate spline forecasts to assess the impact of switching."""
    daily_df = materialize(load_daily_counts(spark, data_dir))
    return validation.compare_models(
        fitting.fit_models(daily_df), fitting.fit_models(daily_df, smooth="thin_plate")
    )


def score_saved_models(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 28
) -> DataFrame:
    """Save the fitted models to a table, then score ``days`` days from ``as_of`` using only that table."""
    saved_models = forecast.save_models(
        fitting.fit_models(load_daily_counts(spark, data_dir))
    )
    return scoring.score_period(saved_models, as_of, as_of + timedelta(days=days - 1))


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    origins: Sequence[date] = BACKTEST_ORIGINS,
    smooth: str = "cubic",
) -> DataFrame:
    """Evaluate the volume model's error and prediction interval coverage over the two weeks after each origin."""
    return validation.rolling_backtest(
        load_daily_counts(spark, data_dir), origins, smooth=smooth
    )


def thin_plate_backtest(
    spark: SparkSession, data_dir: str, origins: Sequence[date] = BACKTEST_ORIGINS
) -> DataFrame:
    """Fit thin-plate models at each origin and score the observed hours of their history and the next two weeks."""
    return refits.backtest_cells(
        load_daily_counts(spark, data_dir), origins, "thin_plate"
    )


def replay_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored forecast with a thin-plate refit, hour by hour, to validate a migration."""
    return refits.replay_forecasts(
        load_daily_counts(spark, data_dir),
        load_stored_forecasts(spark, data_dir),
        "thin_plate",
    )


def refit_changed_sites(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Save models fitted on rows received before ``as_of``, then refit only the hospitals changed by later rows."""
    events = load_clean_events(spark, data_dir, as_of)
    store = ModelStore(spark, f"{create_scratch_folder(spark, 'models')}/table")
    store.refresh(
        materialize(
            daily_counts(events.filter(col("received_at").cast("date") < as_of))
        )
    )
    daily_df = materialize(daily_counts(events))
    refresh_actions = store.refresh(daily_df)
    return refresh_actions.join(
        next_day_mean(daily_df, store.read()), "hospital", "left"
    )


def spline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten-column spline basis for each hospital's days and hours, rounded to eight decimal places."""
    rounded_cols = {
        name: round_half_even(col(name), 8) for name in features.BASIS_COLUMNS
    }
    return features.spline_features(load_daily_counts(spark, data_dir)).withColumns(
        rounded_cols
    )


def volume_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume model's 66 sufficient statistics per hospital and hour, rounded to six decimal places."""
    moments = features.volume_moments(load_daily_counts(spark, data_dir))
    return moments.withColumn("moment", round_half_even(col("moment"), 6))


def volume_fixed_smoothing(
    spark: SparkSession, data_dir: str, smoothing: float = FIXED_SMOOTHING
) -> DataFrame:
    """Return each observed hour's fitted mean and SD, with fixed smoothing so other tools can reproduce them."""
    daily_df = materialize(load_daily_counts(spark, data_dir))
    return scoring.score_cells(
        daily_df, fitting.fit_volume_at(daily_df, smoothing)
    ).select(*_FITTED_CELL)


def occupancy_fixed_smoothing(
    spark: SparkSession, data_dir: str, smoothing: float = FIXED_SMOOTHING
) -> DataFrame:
    """Return hourly arrival probabilities per hospital, with fixed smoothing so other tools can reproduce them."""
    return _occupancy_curves(
        fitting.fit_occupancy_at(load_daily_counts(spark, data_dir), [smoothing])
    )


def occupancy_smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search each hospital's occupancy smoothing over eight powers of ten and flag the lowest-UBRE fit."""
    smoothing = [10.0**exponent for exponent in SMOOTHING_EXPONENTS]
    fits = fitting.fit_occupancy_at(load_daily_counts(spark, data_dir), smoothing)
    log_lambda = (col("level") + SMOOTHING_EXPONENTS[0]).alias("log_lambda")
    return fits.select("hospital", log_lambda, "deviance", "edf", "ubre", "chosen")


def _occupancy_curves(models: DataFrame) -> DataFrame:
    return scoring.score_occupancy(explode_hours(models)).select(
        "hospital",
        "hour",
        col("dates").alias("active_days"),
        get_hourly_value("hour_cells").alias("occupied_days"),
        "probs_log",
    )

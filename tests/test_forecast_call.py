"""Tests for the forecasting API, using synthetic arrivals with a known ground truth."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from arrivalcast import StaffingPolicy, forecast_site, forecast_sites
from arrivalcast.models.fitting import fit_volume
from arrivalcast.models.scoring import score_period
from arrivalcast.models.validation import (
    fit_diagnostics,
    rolling_backtest,
    weekday_residuals,
)
from arrivalcast.operators.counts import daily_counts
from arrivalcast.operators.runs import StoredForecasts
from arrivalcast.plans import refits
from arrivalcast.sources.warehouse import SCHEMAS
from arrivalcast.storage.scratch import get_shared_folder
from tests.brute_force import HOURS
from tests.support import make_arrivals_from_counts, assert_same_rows, day, collect_rows

DAYS = 500
DAILY_CYCLE = np.sin(2 * np.pi * (HOURS - 9) / 24)
TRUE_SD = np.exp(0.4 + 0.3 * DAILY_CYCLE)
TRUE_PROBABILITY = 1 / (1 + np.exp(-1 - 1.5 * DAILY_CYCLE))


def compute_true_mean(days: np.ndarray) -> np.ndarray:
    return (12 + 0.01 * days + np.sin(2 * np.pi * days / DAYS))[
        :, None
    ] + 4 * DAILY_CYCLE


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    rng = np.random.default_rng(11)
    volumes = rng.normal(compute_true_mean(np.arange(DAYS)), TRUE_SD).round()
    counts = {
        "Planted": volumes * (rng.random((DAYS, 24)) < TRUE_PROBABILITY),
        "Constant": np.full((30, 24), 2),
        "Shut at night": rng.poisson(2, (DAYS, 24)) * (np.abs(HOURS - 13) < 7),
        "Shrinking": rng.poisson(np.linspace(12, 2, DAYS)[:, None], (DAYS, 24)),
        "Nine days": np.ones((9, 24)),
        "Nine hours": np.ones((40, 24)) * (HOURS < 10),
    }
    invalid = [
        ("No hours", day(3), 0),
        ("No dates", None, 4),
        (None, day(3), 4),
        ("Planted", day(-5), None),
    ]
    events = make_arrivals_from_counts(spark, counts).union(
        spark.createDataFrame(invalid, "hospital string, date date, hour int")
    )
    path = str(tmp_path_factory.mktemp("planted") / "arrivals")
    events.write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module", params=["cubic", "thin_plate"])
def forecast(arrivals, request):
    return forecast_sites(arrivals, smooth=request.param)


def collect_day_hour_matrix(predictions, hospital: str, column: str) -> np.ndarray:
    hospital_df = predictions.where(col("hospital") == hospital).orderBy("date", "hour")
    return hospital_df.toPandas()[column].to_numpy().reshape(-1, 24)


def test_recovers_ground_truth_curves(forecast):
    mean, sd, probability = (
        collect_day_hour_matrix(forecast.predictions, "Planted", column)
        for column in ("pred_mean", "pred_sd", "probs_log")
    )
    np.testing.assert_allclose(
        mean[:14], compute_true_mean(DAYS + np.arange(14)), atol=0.4
    )
    np.testing.assert_allclose(sd[0], TRUE_SD, rtol=0.12)
    np.testing.assert_allclose(probability[0], TRUE_PROBABILITY, atol=0.04)


def test_forecast_has_linear_trend_and_fixed_daily_seasonality(forecast):
    daily_diffs = np.diff(
        collect_day_hour_matrix(forecast.predictions, "Planted", "pred_mean"), axis=0
    )
    assert daily_diffs.shape == (364, 24) and np.ptp(daily_diffs) < 1e-10
    for column in ("pred_sd", "probs_log"):
        assert not np.ptp(
            collect_day_hour_matrix(forecast.predictions, "Planted", column), axis=0
        ).any()


def test_row_with_null_hour_moves_start_date(forecast):
    assert (
        collect_day_hour_matrix(forecast.predictions, "Planted", "diffdate")[0, 0]
        == DAYS + 5
    )


def test_constant_series_has_constant_forecast(forecast):
    np.testing.assert_allclose(
        collect_day_hour_matrix(forecast.predictions, "Constant", "pred_mean"),
        2,
        atol=1e-8,
    )
    np.testing.assert_allclose(
        collect_day_hour_matrix(forecast.predictions, "Constant", "pred_sd"),
        0.01,
        atol=1e-4,
    )


def test_skipped_series_are_reported_and_keep_their_observations(forecast):
    assert {row.hospital: row.status for row in forecast.skipped.collect()} == {
        "Nine days": "too_few_dates",
        "Nine hours": "too_few_hours",
        "No hours": "no_cells",
        "No dates": "no_cells",
    }
    assert forecast.predictions.count() == 4 * 8760
    assert forecast.observed.where(col("hospital") == "Nine days").count() == 9 * 24


def test_diagnostics_hold_back_only_unreliable_forecasts(forecast):
    report = {
        row.hospital: row
        for row in fit_diagnostics(forecast.models, day(DAYS)).collect()
    }
    assert {
        name: (row.warnings, row.hold_back)
        for name, row in report.items()
        if row.status == "fitted"
    } == {
        "Planted": ("", False),
        "Shut at night": ("unseen_hours", False),
        "Shrinking": ("falls_below_zero", True),
        "Constant": ("short_history,stale,collapsed_band", True),
    }
    assert (
        report["No dates"].hold_back
        and report["Planted"].converged
        and 4 < report["Planted"].hour_edf <= 10
    )


def test_forecast_is_independent_of_row_order_partitioning_and_other_hospitals(
    arrivals,
):
    multi_site = forecast_sites(arrivals).predictions.where(
        col("hospital") == "Planted"
    )
    single_site = forecast_site("Planted", arrivals.repartition(5, "hour")).predictions
    assert_same_rows(single_site, collect_rows(multi_site), tolerance=0)


def test_stored_models_score_historical_dates(spark, arrivals, tmp_path):
    forecast_sites(arrivals, model_path=str(tmp_path / "models"))
    scored = score_period(
        spark.read.parquet(str(tmp_path / "models")), day(-3), day(DAYS + 3)
    )
    expected = compute_true_mean(np.arange(-3, DAYS + 4))
    np.testing.assert_allclose(
        collect_day_hour_matrix(scored, "Planted", "pred_mean"), expected, atol=0.4
    )


def test_horizon_and_prediction_interval_are_configurable(arrivals):
    policy = StaffingPolicy(upper_quantile=0.975, shift_starts=(8, 16, 24))
    predictions = forecast_site(
        "Planted", arrivals, horizon=2, policy=policy
    ).predictions.toPandas()
    assert len(predictions) == 48 and set(
        predictions.hour[predictions["shift"] == 1]
    ) == set(range(8, 16))
    np.testing.assert_allclose(
        (predictions.q_upper - predictions.pred_mean) / predictions.pred_sd,
        1.959964,
        rtol=1e-6,
    )


def test_unknown_hospital_returns_no_rows(arrivals):
    assert forecast_site("planted", arrivals).timeline().count() == 0


def test_invalid_input_raises_descriptive_error(arrivals):
    with pytest.raises(ValueError, match="lacks the columns \\['hour'\\]"):
        forecast_sites(arrivals.drop("hour"))
    with pytest.raises(TypeError, match="date must be a date, not string"):
        forecast_sites(arrivals.withColumn("date", col("date").cast("string")))
    with pytest.raises(ValueError, match="smooth must be one of"):
        forecast_sites(arrivals, smooth="wiggly")
    with pytest.raises(ValueError, match="at least one day"):
        forecast_sites(arrivals, horizon=0)


def test_backtest_does_not_leak_future_data(spark):
    counts = np.vstack([np.full((40, 24), 2), np.full((20, 24), 7)])
    result = rolling_backtest(
        daily_counts(make_arrivals_from_counts(spark, {"Step": counts})),
        [day(5), day(40), day(60)],
    )
    assert_same_rows(
        result, [(day(40), "Step", 960, 336, 7 * 336, 2.0 * 336, 5.0, 0.0, 5.0)]
    )


def test_weekday_residuals_detect_monday_spike(spark):
    is_monday = np.array([day(offset).weekday() == 0 for offset in range(140)])
    daily_df = daily_counts(
        make_arrivals_from_counts(
            spark, {"Rush": np.tile(3 + 7 * is_monday[:, None], 24)}
        )
    )
    shortfall = {
        row.weekday: row.staff_shortfall
        for row in weekday_residuals(daily_df, fit_volume(daily_df)).collect()
    }
    assert shortfall == pytest.approx(
        {weekday: 1.5 if weekday == 1 else -0.25 for weekday in range(1, 8)}, abs=0.02
    )


def test_scores_historical_dates_and_extrapolates_linearly_before_first_date(forecast):
    scored = score_period(forecast.models, day(-3), day(DAYS - 1)).where(
        "hospital = 'Planted'"
    )
    means = np.array(
        collect_rows(scored.orderBy("date", "hour").select("pred_mean"))
    ).reshape(-1, 24)
    assert np.abs(means[3:] - compute_true_mean(np.arange(DAYS))).max() < 0.4
    np.testing.assert_allclose(np.diff(means[:5], 2, axis=0), 0, atol=1e-5)


def test_thin_plate_models_can_be_backtested(arrivals):
    daily_df = daily_counts(arrivals.where("hospital = 'Planted'"))
    fold = rolling_backtest(daily_df, [day(DAYS - 14)], smooth="thin_plate").first()
    assert fold.mae < 0.8 * fold.baseline_mae and 0.7 < fold.coverage < 0.9


def test_all_skipped_series_are_written_to_shared_folder(spark, arrivals, caplog):
    skipped = forecast_sites(arrivals).skipped
    count, path = next(
        record.args for record in caplog.records if "not fitted" in record.msg
    )
    assert count == skipped.count() == 4 and path.rpartition("/")[
        0
    ] == get_shared_folder(spark)
    assert_same_rows(spark.read.parquet(path), collect_rows(skipped))


def test_point_in_time_refits_match_original_forecast(spark, arrivals):
    hospital_df = arrivals.where("hospital = 'Planted'")
    origin = day(400)
    columns = ["pred_mean", "pred_sd", "probs_log"]
    past_forecast = forecast_sites(
        hospital_df.where(col("date") < origin), smooth="thin_plate", horizon=14
    )
    expected = {
        row[:2]: row[2:]
        for row in collect_rows(
            past_forecast.predictions.select("date", "hour", *columns)
        )
    }

    scored = refits.backtest_cells(daily_counts(hospital_df), [origin], "thin_plate")
    test_rows = collect_rows(
        scored.where("kind = 'test'").select("date", "hour", *columns)
    )
    assert_same_rows(test_rows, [(*row[:2], *expected[row[:2]]) for row in test_rows])
    assert (
        test_rows
        and scored.where("kind = 'train'").dropna().count()
        == past_forecast.observed.count()
    )

    runs = [
        (1, origin, "Planted", day(0), day(399)),
        (2, origin, "Planted", day(-9), day(-1)),
    ]
    hours = [(forecast_id, 400, 5, 1.0, 0.5, 0.25) for forecast_id in (1, 2, 3)]
    stored = StoredForecasts(
        spark.createDataFrame(runs, SCHEMAS["forecast_runs"]),
        spark.createDataFrame(hours, SCHEMAS["forecast_hours"]),
    )
    mean, sd, probability = expected[origin, 5]
    assert_same_rows(
        refits.replay_forecasts(daily_counts(hospital_df), stored, "thin_plate").drop(
            "run_date", "hospital", "hour"
        ),
        [
            (
                1,
                origin,
                past_forecast.observed.count(),
                mean,
                sd,
                probability,
                mean - 1,
                sd - 0.5,
                probability - 0.25,
            ),
            (2, day(391), 0, *[None] * 6),
        ],
    )

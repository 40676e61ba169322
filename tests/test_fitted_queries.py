"""Accuracy and cross-query consistency tests for queries that return fitted or approximate values."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from arrivalcast import forecast_sites
from arrivalcast.queries.catalog import named_queries
from arrivalcast.queries.inputs_sql import CELLS, CLEAN, shift
from tests.brute_force import load_cells_by_hospital, filter_eligible_hospitals
from tests.support import FIRST_DAY, assert_same_rows, day, run_sql

Z = 1.2815515655446
HOUR_KEY = ["hospital", "date", "hour"]
SHIFT_KEY = ["hospital", "date", "shift"]


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    @cache
    def run_query(name: str) -> pd.DataFrame:
        return named_queries()[name](spark, sample_dir).toArrow().to_pandas()

    return run_query


@pytest.fixture(scope="module")
def cells(sample_dir):
    return filter_eligible_hospitals(load_cells_by_hospital(sample_dir))


def assert_equal_on_shared_keys(
    left: pd.DataFrame, right: pd.DataFrame, join_keys: list[str], num_rows: int
) -> None:
    """Assert that a one-to-one join on ``join_keys`` returns ``num_rows`` rows and all shared columns match."""
    joined = left.merge(right, on=join_keys, validate="one_to_one")
    shared_columns = set(left.columns) & set(right.columns) - set(join_keys)
    assert len(joined) == num_rows > 0 and shared_columns
    for column in shared_columns:
        np.testing.assert_allclose(
            joined[f"{column}_x"], joined[f"{column}_y"], rtol=1e-9, atol=1e-9
        )


def build_hourly_report(forecast: pd.DataFrame) -> pd.DataFrame:
    return forecast.assign(
        encounter_estimate=forecast.pred_mean.clip(lower=0),
        encounter_lower_boundary=(forecast.pred_mean - Z * forecast.pred_sd).clip(
            lower=0
        ),
        staff_needed_upper=(
            (forecast.pred_mean + Z * forecast.pred_sd).clip(lower=0) / 4
        ).round(4),
    )


def build_shift_report(forecast: pd.DataFrame) -> pd.DataFrame:
    sums = (
        forecast.assign(variance=forecast.pred_sd**2)
        .groupby(SHIFT_KEY)[["pred_mean", "variance"]]
        .sum()
    )
    lower = sums.pred_mean - Z * np.sqrt(sums.variance)
    return pd.DataFrame(
        {"shift_estimate": sums.pred_mean, "staff_needed_lower": (lower / 32).round(4)}
    ).reset_index()


@pytest.mark.parametrize("name", ["forecast_sites", "thin_plate_forecast"])
def test_forecast_covers_one_year_per_hospital_and_starts_near_recent_mean(
    result, cells, name
):
    forecast = result(name)
    assert set(forecast.hospital) == set(cells) and np.isfinite(
        forecast.select_dtypes("number")
    ).all(axis=None)
    assert (
        forecast.pred_sd.between(0.01, 50).all()
        and forecast.probs_log.between(0, 1).all()
    )
    np.testing.assert_allclose(
        forecast.lower_mixed,
        forecast.probs_log * (forecast.pred_mean - Z * forecast.pred_sd).clip(lower=0),
    )
    for hospital, future in forecast.groupby("hospital"):
        days, hours, counts = cells[hospital]
        assert (len(future), future.date.min(), future.date.max()) == (
            8760,
            day(days.max() + 1),
            day(days.max() + 365),
        )
        if len(counts) >= 1000:
            is_recent = days > days.max() - 28
            first_day = (
                future[future.date == future.date.min()].set_index("hour").pred_mean
            )
            assert first_day[hours[is_recent]].mean() == pytest.approx(
                counts[is_recent].mean(), rel=0.15
            )


def test_fit_score_and_forecast_queries_are_consistent(result, cells):
    forecast = result("forecast_sites")
    for name in ("score_volume", "score_occupancy", "union_sites"):
        assert_equal_on_shared_keys(result(name), forecast, HOUR_KEY, len(forecast))
    assert_equal_on_shared_keys(result("forecast_one_site"), forecast, HOUR_KEY, 8760)
    assert result("forecast_one_site").n.sum() == cells["Aldermarsk Central"][2].sum()
    assert_equal_on_shared_keys(
        result("score_saved_models"), forecast, HOUR_KEY, len(cells) * 28 * 24
    )
    first_day = forecast[
        forecast.date == forecast.groupby("hospital").date.transform("min")
    ]
    for name in ("fit_volume", "fit_occupancy"):
        assert_equal_on_shared_keys(
            result(name), first_day, ["hospital", "hour"], len(cells) * 24
        )


def test_arrival_reports_match_forecast(result):
    forecast = result("forecast_sites")
    assert_equal_on_shared_keys(
        result("write_hourly"), build_hourly_report(forecast), HOUR_KEY, len(forecast)
    )
    assert_equal_on_shared_keys(
        result("write_shift"),
        build_shift_report(forecast),
        SHIFT_KEY,
        len(forecast) // 8,
    )
    assert_equal_on_shared_keys(
        result("write_model_output"),
        forecast,
        HOUR_KEY,
        len(result("write_model_output")),
    )


def test_fitted_occupancy_tracks_observed_rates(result):
    for _, hourly in result("fit_occupancy").groupby("hospital"):
        error = hourly.probs_log - hourly.occupied_days / hourly.active_days
        assert abs(error.mean()) < 0.005
        assert hourly.occupied_days.sum() < 1000 or error.abs().mean() < 0.06


def test_fitted_history_is_unbiased_with_calibrated_prediction_intervals(result, cells):
    for hospital, fitted in result("fitted_history").groupby("hospital"):
        assert len(fitted) == cells[hospital].shape[1]
        if len(fitted) >= 1000:
            residual = fitted.n - fitted.pred_mean
            assert fitted.pred_mean.sum() == pytest.approx(fitted.n.sum(), rel=0.03)
            assert (
                residual.std()
                < 1.02 * (fitted.n - fitted.groupby("hour").n.transform("mean")).std()
            )
            assert fitted.n.between(fitted.q_lower, fitted.q_upper).mean() > 0.75
            assert ((residual / fitted.pred_sd) ** 2).mean() == pytest.approx(
                1, abs=0.2
            )


def test_weekday_residuals_match_aggregated_fitted_history(result):
    fitted = result("fitted_history")
    by_weekday = fitted.assign(
        weekday=[date.isoweekday() for date in fitted.date]
    ).groupby(["hospital", "weekday"])
    expected = by_weekday.agg(
        cells=("n", "size"), actual=("n", "sum"), predicted=("pred_mean", "sum")
    ).reset_index()
    assert_equal_on_shared_keys(
        result("weekday_residuals"), expected, ["hospital", "weekday"], len(expected)
    )


def test_smooth_comparison_reports_max_difference_between_forecasts(result):
    joined = result("forecast_sites").merge(result("thin_plate_forecast"), on=HOUR_KEY)
    max_diff = (
        (joined.pred_mean_x - joined.pred_mean_y).abs().groupby(joined.hospital).max()
    )
    report = result("smooth_comparison").set_index("hospital").loc[max_diff.index]
    np.testing.assert_allclose(
        report[["first_day_mean_gap", "last_day_mean_gap"]].max(axis=1),
        max_diff,
        atol=1e-9,
    )


def test_diagnostics_cover_every_hospital_and_all_fits_converge(result, cells):
    report = result("fit_diagnostics").set_index("hospital")
    assert set(report.index) == set(result("fit_readiness").hospital)
    assert (
        report.converged[list(cells)].all() and report.hold_back.drop(list(cells)).all()
    )


def test_backtest_accuracy_is_comparable_to_hourly_mean_baseline(result, cells):
    folds = result("rolling_backtest")
    for fold in folds.itertuples():
        days, hours, counts = cells[fold.hospital]
        lead_days = days - (fold.origin - FIRST_DAY).days
        train = lead_days < 0
        test = (lead_days >= 0) & (lead_days < 14)
        baseline = (
            pd.Series(counts[train])
            .groupby(hours[train])
            .mean()
            .reindex(hours[test])
            .fillna(counts[train].mean())
        )
        assert (fold.train_cells, fold.test_cells, fold.actual) == (
            train.sum(),
            test.sum(),
            counts[test].sum(),
        )
        assert fold.baseline_mae == pytest.approx(
            np.abs(baseline - counts[test]).mean()
        )
    large_folds = folds[folds.train_cells >= 1000]
    assert (
        large_folds.mae @ large_folds.test_cells
        < 1.1 * large_folds.baseline_mae @ large_folds.test_cells
    )
    assert 0.7 < np.average(large_folds.coverage, weights=large_folds.test_cells) < 0.95


def test_stored_thin_plate_models_fit_training_data_and_two_week_holdout(result):
    held_out = []
    for _, fold in result("thin_plate_backtest").groupby(["origin", "hospital"]):
        train = fold[fold.kind == "train"]
        test = fold[fold.kind == "test"]
        assert (fold.groupby("hour")[["pred_sd", "probs_log"]].nunique() == 1).all(
            axis=None
        )
        if len(train) >= 1000:
            residual = train.n - train.pred_mean
            hourly = train.groupby("hour").n
            assert train.pred_mean.sum() == pytest.approx(train.n.sum(), rel=0.05)
            assert np.sqrt((residual**2).mean()) <= 0.01 + 1.1 * (
                train.n - hourly.transform("mean")
            ).std(ddof=0)
            assert (residual.abs() <= Z * train.pred_sd).mean() >= 0.7
            assert (
                hourly.nunique().min() == 1
                or 0.5 <= ((residual / train.pred_sd) ** 2).mean() <= 1.5
            )
            held_out.append(
                test.assign(
                    baseline=test.hour.map(hourly.mean()).fillna(train.n.mean())
                )
            )
    test = pd.concat(held_out, ignore_index=True)
    error = (test.n - test.pred_mean).abs()
    assert error.mean() <= 1.2 * (test.n - test.baseline).abs().mean()
    assert 0.65 <= (error <= Z * test.pred_sd).mean() <= 0.97


def test_forecasts_by_admit_type_sum_to_recent_daily_volume(result, sample_dir):
    sql = """
        WITH typed AS (
            SELECT *, max(arrival_date) OVER (PARTITION BY hospital, admit_type) - arrival_date < 28 AS recent
            FROM arrivals WHERE COLUMNS(*) IS NOT NULL AND arrival_hour BETWEEN 1 AND 24)
        SELECT hospital, admit_type, count(*) FILTER (recent) / count(DISTINCT arrival_date) FILTER (recent) AS daily
        FROM typed GROUP BY ALL HAVING count(DISTINCT arrival_date) >= 10 AND count(DISTINCT arrival_hour) >= 10"""
    expected = run_sql(sql, sample_dir).df().set_index(["hospital", "admit_type"]).daily
    shifts = result("forecast_by_admit_type")
    series = shifts.groupby(["hospital", "admit_type"])
    assert series.size().to_dict() == dict.fromkeys(expected.index, 1095)
    first_day = shifts[shifts.date == series.date.transform("min")]
    assert first_day.expected_arrivals.sum() == pytest.approx(expected.sum(), rel=0.2)


def test_only_hospitals_with_new_rows_are_refitted(result, sample_dir):
    sql = f"""
        WITH {CLEAN},
        timed AS (
            SELECT *, received_at < '2018-03-05' AS known, max(date) OVER (PARTITION BY hospital) - date < 28 AS recent
            FROM clean WHERE hour IS NOT NULL)
        SELECT hospital, count(DISTINCT (date, hour)) AS cells, count(*) AS total_n,
            CASE WHEN least(count(DISTINCT date), count(DISTINCT hour)) < 10 THEN 'too_small'
                 WHEN least(count(DISTINCT date) FILTER (known), count(DISTINCT hour) FILTER (known)) < 10 THEN 'new'
                 WHEN bool_and(known) THEN 'kept' ELSE 'refit' END AS action,
            count(*) FILTER (recent) / count(DISTINCT (date, hour)) FILTER (recent) AS recent_mean
        FROM timed GROUP BY hospital"""
    expected = run_sql(sql, sample_dir).df().set_index("hospital").sort_index()
    actual = result("refit_changed_sites").set_index("hospital").sort_index()
    assert (
        actual[["action", "cells", "total_n"]].to_dict()
        == expected[["action", "cells", "total_n"]].to_dict()
    )
    assert actual.next_day_mean.isna().equals(actual.action == "too_small")
    is_large = (expected.cells >= 1000) & (expected.action != "too_small")
    np.testing.assert_allclose(
        actual.next_day_mean[is_large], expected.recent_mean[is_large], rtol=0.15
    )


def test_hourly_quantile_rank_error_is_within_one_percent(result, sample_dir):
    cells = run_sql(
        f"WITH {CELLS} SELECT *, {shift('hour')} AS shift FROM cells", sample_dir
    ).df()
    assert (
        len(result("approx_hourly_band"))
        == cells.groupby(["hospital", "shift"]).ngroups + 3
    )
    for row in result("approx_hourly_band").itertuples():
        counts = cells.n[
            (cells["shift"] == row.shift)
            & ((cells.hospital == row.hospital) | (row.hospital is None))
        ]
        assert row.cells == len(counts)
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert (
                estimate in counts.values
                and (counts < estimate).mean() - 0.01
                <= quantile
                <= (counts <= estimate).mean() + 0.01
            )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_distinct_patients_is_exact_below_sketch_capacity(
    spark, request, tables
):
    sql = f"""
        WITH {CLEAN}
        SELECT hospital, period, count(*), count(DISTINCT patient_id), count(DISTINCT encounter_id)
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), 'all']) AS period FROM clean) GROUP BY ALL"""
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        named_queries()["approx_distinct_patients"](spark, data_dir),
        run_sql(sql, data_dir).fetchall(),
    )

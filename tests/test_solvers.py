"""Unit tests for the numerical solvers. No Spark session is required."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from arrivalcast.solvers import basis, moments, occupancy, series, volume
from tests import brute_force
from tests.brute_force import HOURS

SMOOTHS = [basis.cubic_smooth, basis.thin_plate_smooth]


def generate_noisy_counts(num_days: int = 90) -> np.ndarray:
    rate = 6 + 2 * np.sin(np.arange(num_days) / 14)[:, None] + 4 * np.sin(HOURS / 4)
    return np.random.default_rng(1).poisson(rate + 0.5).astype(float)


def build_likelihood(
    counts: np.ndarray, smooth=basis.cubic_smooth
) -> volume.Likelihood:
    days = np.arange(len(counts))
    return volume.Likelihood(
        moments.from_counts(counts, smooth(days, days)), smooth(HOURS, HOURS)
    )


def test_cubic_smooth_spans_natural_splines():
    x = np.linspace(-0.7, 3, 200)
    expected = brute_force.build_knot_basis(x) @ basis.SMOOTH_AT_KNOTS
    np.testing.assert_allclose(
        basis.cubic_smooth(x, np.array([0, 1])), expected, atol=1e-9
    )


@pytest.mark.parametrize("smooth", SMOOTHS)
def test_penalised_coefficients_measure_curvature_and_extrapolation_is_linear(smooth):
    observed_x = np.sort(np.append(np.random.default_rng(2).random(40), [0, 1]))
    x, step = np.linspace(-0.5, 1.5, 8001, retstep=True)
    curvature = np.diff(smooth(x, observed_x), 2, axis=0) / step**2
    np.testing.assert_allclose(
        curvature.T @ curvature * step, np.diag(basis.PENALISED_MASK), atol=1e-4
    )
    np.testing.assert_allclose(curvature[np.abs(x[1:-1] - 0.5) > 0.501], 0, atol=1e-4)


@pytest.mark.parametrize(
    "seen",
    [
        np.arange(10),
        np.arange(400),
        np.append(np.arange(60), np.arange(300, 420)),
        np.arange(2100),
    ],
)
def test_thin_plate_smooth_spans_truncated_eigenbasis(seen):
    x = (seen - seen.mean()) / np.ptp(seen)
    eigvals, eigvecs = np.linalg.eigh(np.abs(x[:, None] - x) ** 3)
    top_indices = np.argsort(-np.abs(eigvals))[:10]
    linear_basis = np.vander(x, 2)
    null_space = np.linalg.svd(linear_basis.T @ eigvecs[:, top_indices]).Vh[2:].T
    expected = np.linalg.qr(
        np.hstack(
            [linear_basis, eigvecs[:, top_indices] * eigvals[top_indices] @ null_space]
        )
    ).Q
    actual = np.linalg.qr(basis.thin_plate_smooth(seen, seen)).Q
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=1e-8)


def test_likelihood_from_moments_matches_sum_over_cells():
    counts = generate_noisy_counts()
    days = np.arange(len(counts))
    coefs = np.random.default_rng(3).normal(size=29)
    hour_basis = basis.cubic_smooth(HOURS, HOURS)
    mean = (basis.cubic_smooth(days, days)[:, 1:] @ coefs[volume.TREND])[
        :, None
    ] + hour_basis @ coefs[volume.CURVE]
    sd = 0.01 + np.exp(hour_basis @ coefs[volume.SPREAD])
    expected = (np.log(sd) + ((counts - mean) / sd) ** 2 / 2)[counts > 0].sum()
    likelihood = build_likelihood(counts)
    shrinkage_penalty = (
        volume.SPREAD_SHRINKAGE
        * ((np.log(sd - 0.01) - likelihood.pooled_spread) ** 2).sum()
        / 2
    )
    assert likelihood.derivatives(coefs)[0] == pytest.approx(
        expected + shrinkage_penalty, rel=1e-9
    )


def test_derivatives_match_finite_differences():
    likelihood = build_likelihood(generate_noisy_counts())
    coefs = np.random.default_rng(4).normal(size=29)
    _, gradient, hessian = likelihood.derivatives(coefs)
    weights = np.cov(np.random.default_rng(5).normal(size=(29, 40)))
    trace_gradient = likelihood.trace_gradient(coefs, weights)
    for i, step in enumerate(1e-5 * np.eye(29)):
        forward = likelihood.derivatives(coefs + step)
        backward = likelihood.derivatives(coefs - step)
        assert (forward[0] - backward[0]) / 2e-5 == pytest.approx(
            gradient[i], rel=1e-5, abs=1e-4
        )
        np.testing.assert_allclose(
            (forward[1] - backward[1]) / 2e-5, hessian[i], rtol=1e-5, atol=1e-4
        )
        # The trace is about 1e6, so its finite difference needs a larger step to keep rounding error from dominating.
        hessian_diff = (
            likelihood.derivatives(coefs + 100 * step)[2]
            - likelihood.derivatives(coefs - 100 * step)[2]
        )
        assert np.trace(weights @ hessian_diff) / 2e-3 == pytest.approx(
            trace_gradient[i], rel=1e-5
        )


@pytest.mark.parametrize("smooth", SMOOTHS)
def test_smoothing_parameters_are_local_reml_optimum(smooth):
    likelihood = build_likelihood(generate_noisy_counts(), smooth)
    fit = volume.fit(likelihood)

    def compute_reml(log_offset):
        return volume.find_mode(
            likelihood, np.log(fit.smoothing) + log_offset, fit.coefficients
        ).criterion

    assert fit.converged
    assert all(
        compute_reml(step * axis) > compute_reml(0)
        for axis in np.eye(3)
        for step in (-2, -0.05, 0.05, 2)
    )


def test_trend_edf_is_low_for_linear_data_and_high_for_sinusoidal_data():
    noise = np.random.default_rng(5).normal(size=(200, 24))
    days = np.arange(200)[:, None]
    linear_fit = volume.fit(build_likelihood((50 + 0.1 * days + noise).round()))
    sinusoidal_fit = volume.fit(
        build_likelihood((50 + 5 * np.sin(days / 14) + noise).round())
    )
    assert linear_fit.edf[0] < 3 < 8 < sinusoidal_fit.edf[0]


def test_fit_is_numerically_stable_for_large_counts():
    counts = generate_noisy_counts() + 1
    base_fit = volume.fit(build_likelihood(counts))
    shifted_fit = volume.fit(build_likelihood(counts + 1e9))
    assert shifted_fit.converged
    np.testing.assert_allclose(
        shifted_fit.coefficients[volume.SPREAD],
        base_fit.coefficients[volume.SPREAD],
        atol=1e-3,
    )


@pytest.mark.parametrize("smooth", SMOOTHS)
def test_fit_is_unique_when_hour_and_date_are_collinear(smooth):
    fit = volume.fit(build_likelihood(np.diag(HOURS).astype(float), smooth))
    np.testing.assert_allclose(fit.coefficients[volume.TREND], 0, atol=1e-6)
    np.testing.assert_allclose(
        smooth(HOURS, HOURS) @ fit.coefficients[volume.CURVE], HOURS, atol=1e-6
    )


def test_standard_deviation_stays_bounded_for_sparse_hours():
    rate = 0.2 * np.exp(-(((HOURS - 13) / 4) ** 2))
    for seed in range(30):
        counts = np.random.default_rng(seed).poisson(rate, (200, 24))
        rows = np.column_stack([np.arange(200), counts])[counts.any(axis=1)].astype(
            float
        )
        sd = series.thin_plate_models(rows.ravel(), 199, len(rows))["hour_sd"]
        assert sd.max() < 2 * counts.max()
        hour_basis = basis.thin_plate_smooth(HOURS, HOURS[counts.any(axis=0)])
        log_sd = np.log(sd - 0.01)
        np.testing.assert_allclose(
            hour_basis @ np.linalg.lstsq(hour_basis, log_sd)[0], log_sd, atol=1e-8
        )


def test_weak_ridge_converges_when_every_hour_is_occupied():
    assert occupancy.fit(
        np.full(24, 400),
        400,
        basis.thin_plate_smooth(HOURS, HOURS),
        occupancy.WEAK_RIDGE,
    ).converged


def test_occupancy_ubre_is_no_worse_than_fine_grid_search():
    occupied = np.random.default_rng(6).binomial(
        300, 1 / (1 + np.exp(-2 * np.sin(HOURS / 4)))
    )
    hour_basis = basis.cubic_smooth(HOURS, HOURS)
    grid_fits = occupancy.fit_smoothing_grid(
        occupied, 300, hour_basis, np.logspace(-9, 4, 400)
    )
    assert occupancy.fit(occupied, 300, hour_basis).ubre < grid_fits.ubre.min() + 1e-6


@pytest.mark.parametrize("days", [10, 400, 40_000])
@pytest.mark.parametrize("open_hours", [HOURS > 0, HOURS > 8, np.abs(HOURS - 13) < 6])
def test_occupancy_fit_stays_finite_under_perfect_separation(days, open_hours):
    fit = occupancy.fit(days * open_hours, days, basis.cubic_smooth(HOURS, HOURS))
    assert fit.converged
    if days == 10:
        # Too few days to support a sharp transition, so compare with a brute-force fit using the same smoothing.
        day, hour = np.nonzero(np.tile(open_hours, (days, 1)))
        np.testing.assert_allclose(
            fit.probability,
            brute_force.occupancy(day, hour + 1, fit.smoothing)[0],
            atol=1e-8,
        )
        np.testing.assert_array_equal(fit.probability.round(), open_hours)
    else:
        np.testing.assert_allclose(fit.probability, open_hours, atol=0.05)


def test_solver_failure_is_isolated_to_one_series():
    def invert(statistics, span, dates):
        return {"inverse": np.linalg.inv(statistics.reshape(1, 1)).item()}

    rows = [
        {"status": status, "span": 9, "dates": 10, "statistics": [value]}
        for status, value in [("ready", 0.0), ("too_few_dates", 0.0), ("ready", 4.0)]
    ]
    output_schema = pa.schema({"status": pa.string(), "inverse": pa.float64()})
    (result,) = series.solve_batches(
        [pa.RecordBatch.from_pylist(rows)], invert, output_schema
    )
    assert result.to_pydict() == {
        "status": ["fit_failed", "too_few_dates", "fitted"],
        "inverse": [None, None, 0.25],
    }


def test_pickled_solver_runs_when_package_is_not_importable():
    statistics = np.column_stack([np.arange(90), generate_noisy_counts()]).ravel()
    script = (
        "import pickle, sys; sys.modules['arrivalcast'] = None; "
        "solver, statistics = pickle.load(sys.stdin.buffer); print(solver(statistics, 89, 90)['daily_slope'])"
    )
    payload = cloudpickle.dumps((series.thin_plate_models, statistics))
    slope = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True, check=True
    ).stdout
    assert float(slope) == pytest.approx(
        series.thin_plate_models(statistics, 89, 90)["daily_slope"]
    )

"""Solvers that convert one series' row of statistics into its row of the model table.

Each solver takes the flat ``statistics`` array that `arrivalcast.models.statistics` built for it, the
``span`` in days from the first cell to the last, and the number of ``dates`` with a cell.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from arrivalcast.solvers import moments, occupancy, volume
from arrivalcast.solvers.basis import (
    PIECES,
    BASIS_SIZE,
    SMOOTH_AT_KNOTS,
    cubic_smooth,
    thin_plate_smooth,
)

Solver = Callable[[np.ndarray, int, int], dict]

READY = "ready"
FITTED = "fitted"
FIT_FAILED = "fit_failed"

_HOURS = np.arange(1, 25)
_POWER_SUM_WIDTH = 14


def solve_batches(
    batches: Iterator[pa.RecordBatch], solver: Solver, output: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Run ``solver`` on every ready series. Numerical failures are marked ``FIT_FAILED`` without failing the batch."""
    for batch in batches:
        rows = batch.drop_columns("statistics").to_pylist()
        for row, statistics in zip(rows, batch["statistics"]):
            if row["status"] != READY:
                continue
            try:
                with np.errstate(over="raise", invalid="raise", divide="raise"):
                    row.update(
                        solver(statistics.values.to_numpy(), row["span"], row["dates"]),
                        status=FITTED,
                    )
            except (np.linalg.LinAlgError, FloatingPointError):
                row.update(status=FIT_FAILED)
        yield pa.RecordBatch.from_pylist(rows, output)


def cubic_volume(statistics: np.ndarray, span: int, dates: int) -> dict:
    hour_stats = moments.from_power_sums(statistics.reshape(-1, _POWER_SUM_WIDTH), span)
    model, trend = _fit_volume_columns(
        hour_stats, cubic_smooth(_HOURS, hour_stats.hours), _cubic_trend_end(span)
    )
    return model | _trend_pieces(trend)


def cubic_occupancy(statistics: np.ndarray, span: int, dates: int) -> dict:
    return _fit_occupancy_columns(statistics, dates, cubic_smooth, occupancy.RIDGE)


def cubic_models(statistics: np.ndarray, span: int, dates: int) -> dict:
    model = cubic_volume(statistics, span, dates)
    return model | cubic_occupancy(model["hour_cells"], span, dates)


def thin_plate_volume(statistics: np.ndarray, span: int, dates: int) -> dict:
    rows = statistics.reshape(dates, -1)
    rows = rows[rows[:, 0].argsort()]
    days = (rows[:, 0] - rows[0, 0]).astype(int)
    counts = rows[:, 1:]
    # Pad by one day at each end to get the slopes for linear extrapolation.
    trend_basis = thin_plate_smooth(np.arange(-1, days[-1] + 2), days)
    hour_stats = moments.from_counts(counts, trend_basis[days + 1])
    model, trend = _fit_volume_columns(
        hour_stats, thin_plate_smooth(_HOURS, hour_stats.hours), trend_basis[-2:]
    )
    daily_trend = trend_basis[:-1, 1:] @ trend
    return model | {"trend_by_day": daily_trend - daily_trend[-1]}


def thin_plate_occupancy(statistics: np.ndarray, span: int, dates: int) -> dict:
    return _fit_occupancy_columns(
        statistics, dates, thin_plate_smooth, occupancy.WEAK_RIDGE
    )


def thin_plate_models(statistics: np.ndarray, span: int, dates: int) -> dict:
    model = thin_plate_volume(statistics, span, dates)
    return model | thin_plate_occupancy(model["hour_cells"], span, dates)


def reweighted_volume(
    statistics: np.ndarray, span: int, dates: int, smoothing: float, passes: int
) -> dict:
    hour_stats = moments.from_power_sums(statistics.reshape(-1, _POWER_SUM_WIDTH), span)
    hour_basis = cubic_smooth(_HOURS, _HOURS)
    mean, sd = volume.fit_reweighted(
        volume.Likelihood(hour_stats, hour_basis), smoothing, passes
    )
    curves = _mean_curves(mean, hour_basis, _cubic_trend_end(span))
    return (
        curves
        | _trend_pieces(mean[volume.TREND])
        | {"hour_sd": _by_hour(hour_stats.hours, sd, np.nan)}
    )


def occupancy_levels(
    statistics: np.ndarray, span: int, dates: int, smoothing: Sequence[float]
) -> dict:
    fits = occupancy.fit_smoothing_grid(
        statistics, dates, cubic_smooth(_HOURS, _HOURS), np.array(smoothing)
    )
    levels = zip(fits.probability, fits.deviance, fits.edf, fits.ubre)
    return {
        "hour_cells": statistics.astype(np.int64),
        "levels": list(levels),
        "best_level": int(fits.ubre.argmin()),
    }


def knot_moments(statistics: np.ndarray, span: int, dates: int) -> dict:
    hour_stats = moments.from_power_sums(statistics.reshape(-1, _POWER_SUM_WIDTH), span)
    return {
        "moments": list(
            zip(
                hour_stats.hours,
                moments.to_knot_basis(hour_stats).reshape(-1, (BASIS_SIZE + 1) ** 2),
            )
        )
    }


def _fit_volume_columns(
    hour_stats: moments.HourMoments, hour_basis: np.ndarray, trend_end: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Fit the volume model and return its model table columns and trend coefficients."""
    fit = volume.fit(volume.Likelihood(hour_stats, hour_basis))
    model = _mean_curves(fit.coefficients, hour_basis, trend_end) | {
        "hour_sd": volume.SD_FLOOR
        + np.exp(hour_basis @ fit.coefficients[volume.SPREAD]),
        "hour_cells": _by_hour(hour_stats.hours, hour_stats.cells, 0).astype(np.int64),
        "hour_average": _by_hour(
            hour_stats.hours,
            hour_stats.average,
            np.average(hour_stats.average, weights=hour_stats.cells),
        ),
        "volume_fit": (fit.converged, fit.steps, fit.smoothing, fit.edf),
    }
    return model, fit.coefficients[volume.TREND]


def _fit_occupancy_columns(
    occupied_days: np.ndarray, dates: int, basis_fn: Callable, ridge: float
) -> dict:
    fit = occupancy.fit(occupied_days, dates, basis_fn(_HOURS, _HOURS), ridge)
    return {
        "hour_cells": occupied_days.astype(np.int64),
        "hour_probability": fit.probability,
        "occupancy_fit": (bool(fit.converged), fit.smoothing, fit.edf),
    }


def _mean_curves(
    coefficients: np.ndarray, hour_basis: np.ndarray, trend_end: np.ndarray
) -> dict:
    """Compute the last day's hourly means and daily slope. ``trend_end`` is the basis for that day and the next."""
    last_trend, next_trend = trend_end[:, 1:] @ coefficients[volume.TREND]
    return {
        "hour_mean": last_trend + hour_basis @ coefficients[volume.CURVE],
        "daily_slope": next_trend - last_trend,
    }


def _cubic_trend_end(span: int) -> np.ndarray:
    return cubic_smooth(np.array([span, span + 1]), np.array([0, span]))


def _trend_pieces(coefficients: np.ndarray) -> dict:
    at_knots = SMOOTH_AT_KNOTS[:, 1:] @ coefficients
    return {"trend": (PIECES @ (at_knots - at_knots[-1])).tolist()}


def _by_hour(hours: np.ndarray, values: np.ndarray, fill_value: float) -> np.ndarray:
    result = np.full(len(_HOURS), float(fill_value))
    result[hours - 1] = values
    return result

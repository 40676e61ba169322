"""Occupancy model for one series: the probability of at least one arrival in an hour.

    log odds of an arrival = curve(hour)

The model has no trend, so it needs only the 24 counts of occupied days and the number of active days. A grid
of smoothing parameters is fitted in one batch and compared by the unbiased risk estimate (UBRE).
"""

from typing import NamedTuple

import numpy as np

from arrivalcast.solvers.basis import PENALISED_MASK

# Ridge penalty on the log odds. Keeps them finite for hours that are always or never occupied.
RIDGE = 0.001
# For parity with software that has no ridge penalty. Results differ only near hours that are never occupied.
WEAK_RIDGE = 1e-6

_MAX_ITERATIONS = 100
_MAX_HALVINGS = 30


class OccupancyFits(NamedTuple):
    """Fit results, with one entry per smoothing parameter."""

    smoothing: np.ndarray
    coefficients: np.ndarray
    probability: np.ndarray
    deviance: np.ndarray
    edf: np.ndarray
    ubre: np.ndarray
    converged: np.ndarray

    def least_risk(self) -> "OccupancyFits":
        """Return the fit with the lowest UBRE."""
        return OccupancyFits(*(field[self.ubre.argmin()] for field in self))


def fit_smoothing_grid(
    occupied_days: np.ndarray,
    active_days: int,
    basis: np.ndarray,
    smoothing: np.ndarray,
    ridge: float = RIDGE,
    initial_coefficients: np.ndarray | float = 0.0,
) -> OccupancyFits:
    """Minimise deviance + smoothing x curvature + ridge for each value in ``smoothing``, using Newton's method."""
    penalties = (
        smoothing[:, None, None] * np.diag(PENALISED_MASK) + ridge * basis.T @ basis
    )

    def compute_deviance(beta: np.ndarray) -> np.ndarray:
        log_odds = beta @ basis.T
        return 2 * (
            active_days * np.logaddexp(0, log_odds).sum(axis=1)
            - log_odds @ occupied_days
        )

    def compute_loss(beta: np.ndarray) -> np.ndarray:
        return (
            compute_deviance(beta)
            + (beta[:, None, :] @ penalties @ beta[:, :, None]).ravel()
        )

    coefficients = (
        np.zeros((len(smoothing), len(PENALISED_MASK))) + initial_coefficients
    )
    loss = compute_loss(coefficients)
    for _ in range(_MAX_ITERATIONS):
        log_odds = coefficients @ basis.T
        probability, complement = np.exp(-np.logaddexp(0, [-log_odds, log_odds]))
        information = (
            basis.T * (active_days * probability * complement)[:, None, :]
        ) @ basis
        residuals = (
            active_days - occupied_days
        ) * probability - occupied_days * complement
        gradient = (residuals @ basis)[:, :, None] + penalties @ coefficients[
            :, :, None
        ]
        step = np.linalg.solve(information + penalties, gradient)[:, :, 0]
        converged = np.abs(step @ basis.T).max(axis=1) < 1e-9
        if converged.all():
            break
        for _ in range(_MAX_HALVINGS):
            trial_loss = compute_loss(coefficients - step)
            loss_increased = trial_loss > loss + 1e-10 * active_days
            if not loss_increased.any():
                break
            step[loss_increased] /= 2
        coefficients = coefficients - step
        loss = trial_loss

    deviance = compute_deviance(coefficients)
    edf = np.linalg.solve(information + penalties, information).trace(axis1=1, axis2=2)
    ubre = (deviance + 2 * edf) / (active_days * len(occupied_days)) - 1
    return OccupancyFits(
        smoothing, coefficients, probability, deviance, edf, ubre, converged
    )


def fit(
    occupied_days: np.ndarray, active_days: int, basis: np.ndarray, ridge: float = RIDGE
) -> OccupancyFits:
    """Return the lowest-UBRE fit from a grid search over powers of ten, refined twice around the best value."""
    best = fit_smoothing_grid(
        occupied_days, active_days, basis, 10.0 ** np.arange(-9, 5), ridge
    ).least_risk()
    for spacing in (1 / 4, 1 / 16):
        refined_grid = best.smoothing * 10.0 ** (spacing * np.arange(-3, 4))
        best = fit_smoothing_grid(
            occupied_days, active_days, basis, refined_grid, ridge, best.coefficients
        ).least_risk()
    return best

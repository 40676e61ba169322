"""Volume model for a single series: the hourly arrival count, conditional on at least one arrival.

    n ~ Normal(trend(date) + curve(hour), sd = 0.01 + exp(spread(hour)))

Coefficients are estimated with Newton's method on the penalised likelihood. The three smoothing parameters maximise
the Laplace approximation of the restricted likelihood (REML; Wood, Pya and Säfken 2016). Each iteration uses only
the hourly moments, so its cost does not depend on the length of the history.
"""

from typing import NamedTuple

import numpy as np

from arrivalcast.solvers.basis import BASIS_SIZE, PENALISED_MASK
from arrivalcast.solvers.moments import HourMoments

SD_FLOOR = 0.01

# Slices of the coefficient vector for each term. The trend has no intercept because the curve already has one.
TREND = slice(0, BASIS_SIZE - 1)
CURVE = slice(BASIS_SIZE - 1, 2 * BASIS_SIZE - 1)
SPREAD = slice(2 * BASIS_SIZE - 1, 3 * BASIS_SIZE - 1)
MEAN = slice(TREND.start, CURVE.stop)
_PENALISED = np.kron(np.eye(3), PENALISED_MASK)[:, 1:]
_RANK = PENALISED_MASK.sum()

# Shrink each hour's log spread towards that of the pooled residuals, with the weight of half a cell. This prevents
# divergence on the log scale for hours with few or no cells, and ensures an optimum for hours with a constant count.
SPREAD_SHRINKAGE = 1.0
_MIN_POOLED_SD = 1e-4

# Limits for the coefficient and smoothing optimisers. Spread and smoothing limits are on the natural log scale.
_MAX_SPREAD_STEP = 4.0
_MAX_SMOOTHING_STEP = 4.0
_SMOOTHING_RANGE = 16.0
_MAX_ITERATIONS = 100
_STEP_SIZES = 0.5 ** np.arange(12)


class VolumeFit(NamedTuple):
    """A fitted model. ``smoothing`` and ``edf`` (effective degrees of freedom) are ordered trend, curve, spread."""

    coefficients: np.ndarray
    smoothing: np.ndarray
    edf: np.ndarray
    steps: int
    converged: bool


class Likelihood:
    """Negative log-likelihood of a series, including spread shrinkage, as a function of the coefficients."""

    def __init__(self, moments: HourMoments, day_basis: np.ndarray):
        """``day_basis`` has one row for each of the 24 hours, including hours with no cells."""
        self.cells = moments.cells
        self.hour_smooth = day_basis[moments.hours - 1]
        self._day_smooth = day_basis
        # design[h] maps the mean coefficients to hour h's weights on the trend basis, intercept first.
        self._design = np.zeros((len(self.cells), BASIS_SIZE, MEAN.stop))
        self._design[:, 0, CURVE] = self.hour_smooth
        self._design[:, 1:, TREND] = np.eye(BASIS_SIZE - 1)
        self._gram = moments.gram.copy()
        unpenalised = self._design[:, :, ~_PENALISED.any(axis=0)[MEAN]]
        if (
            np.linalg.cond(
                (unpenalised.mT @ self._gram[:, :-1, :-1] @ unpenalised).sum(axis=0)
            )
            > 1e12
        ):
            # Hour and date are collinear, so their slopes are not identifiable. Penalising the trend's
            # slope makes the solution unique without changing the fit.
            self._gram[:, 1, 1] += self.cells
        self._normal = self._design.mT @ self._gram[:, :-1, :-1] @ self._design
        self._count = np.zeros((len(self.cells), BASIS_SIZE + 1))
        self._count[:, 0], self._count[:, -1] = moments.level, 1

        # Initialise with moderate smoothing for all terms, an unweighted mean and a pooled spread for all hours.
        ones = np.ones(len(self.cells))
        information = np.append(
            np.diag(self.normal_matrix(ones)), 2 * self.cells @ self.hour_smooth**2
        )
        smoothing = _PENALISED @ information / 1000
        mean, sd = self.least_squares(ones, (smoothing @ _PENALISED)[MEAN])
        pooled_sd = max(
            np.sqrt(np.average((sd - SD_FLOOR) ** 2, weights=self.cells)),
            _MIN_POOLED_SD,
        )
        self.pooled_spread = np.log(pooled_sd)
        variance = (SD_FLOOR + pooled_sd) ** 2
        coefficients = np.concatenate(
            [mean, [self.pooled_spread], np.zeros(BASIS_SIZE - 1)]
        )
        self.starting_point = np.log(smoothing / [variance, variance, 1]), coefficients

    def residuals(self, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hour's residual sum of squares and residual cross products with the mean's design columns."""
        weights = self._count.copy()
        weights[:, :-1] -= self._design @ mean
        products = (weights[:, None, :] @ self._gram)[:, 0]
        return (
            np.vecdot(products, weights),
            (products[:, None, :-1] @ self._design)[:, 0],
        )

    def residual_sd(self, mean: np.ndarray) -> np.ndarray:
        """Return each hour's root mean square residual plus `SD_FLOOR`."""
        return SD_FLOOR + np.sqrt(np.maximum(self.residuals(mean)[0], 0) / self.cells)

    def normal_matrix(self, precision: np.ndarray) -> np.ndarray:
        return (precision @ self._normal.reshape(len(precision), -1)).reshape(
            MEAN.stop, MEAN.stop
        )

    def least_squares(
        self, sd: np.ndarray, penalty: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Solve penalised least squares given the hourly ``sd``. Return the mean coefficients and residual SDs."""
        precision = sd**-2
        rhs = precision @ self.residuals(np.zeros(MEAN.stop))[1]
        mean = np.linalg.solve(self.normal_matrix(precision) + np.diag(penalty), rhs)
        return mean, self.residual_sd(mean)

    def derivatives(
        self, coefficients: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the value, gradient and Hessian at ``coefficients``."""
        rss, products = self.residuals(coefficients[MEAN])
        log_spread = self.hour_smooth @ coefficients[SPREAD]
        sd = SD_FLOOR + np.exp(log_spread)
        precision = 1 / (sd * sd)
        dlog_sd = 1 - SD_FLOOR / sd
        weighted_rss = rss * precision

        offset = self._day_smooth @ coefficients[SPREAD] - self.pooled_spread
        value = (
            self.cells @ np.log(sd)
            + (weighted_rss.sum() + SPREAD_SHRINKAGE * offset @ offset) / 2
        )
        hourly_grad = dlog_sd * (self.cells - weighted_rss)
        spread_grad = (
            hourly_grad @ self.hour_smooth
            + SPREAD_SHRINKAGE * offset @ self._day_smooth
        )
        gradient = np.concatenate([-precision @ products, spread_grad])
        curvature = (1 - dlog_sd) * hourly_grad + 2 * dlog_sd * dlog_sd * weighted_rss
        hessian = np.empty((SPREAD.stop, SPREAD.stop))
        hessian[MEAN, MEAN] = self.normal_matrix(precision)
        hessian[MEAN, SPREAD] = (
            products.T * (2 * precision * dlog_sd)
        ) @ self.hour_smooth
        hessian[SPREAD, MEAN] = hessian[MEAN, SPREAD].T
        hessian[SPREAD, SPREAD] = (self.hour_smooth.T * curvature) @ self.hour_smooth
        hessian[SPREAD, SPREAD] += (
            SPREAD_SHRINKAGE * self._day_smooth.T @ self._day_smooth
        )
        return value, gradient, hessian

    def trace_gradient(
        self, coefficients: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of ``trace(weights @ Hessian)`` for a fixed symmetric matrix ``weights``."""
        rss, products = self.residuals(coefficients[MEAN])
        sd = SD_FLOOR + np.exp(self.hour_smooth @ coefficients[SPREAD])
        precision = 1 / (sd * sd)
        dlog_sd = 1 - SD_FLOOR / sd
        # Per-hour weighted terms for the Hessian's mean, cross and spread blocks.
        mean_term = self._normal.reshape(len(sd), -1) @ weights[MEAN, MEAN].ravel()
        cross_term = self.hour_smooth @ weights[SPREAD, MEAN]
        spread_term = np.vecdot(
            self.hour_smooth @ weights[SPREAD, SPREAD], self.hour_smooth
        )

        d_mean = (
            4 * (self._normal @ cross_term[:, :, None])[:, :, 0]
            + (spread_term * (6 * dlog_sd - 2))[:, None] * products
        )
        d_curvature = (1 - dlog_sd) * (1 - 2 * dlog_sd) * self.cells - (
            1 - 9 * dlog_sd + 12 * dlog_sd**2
        ) * rss * precision
        d_spread = (
            precision
            * ((4 - 12 * dlog_sd) * np.vecdot(products, cross_term) - 2 * mean_term)
            + d_curvature * spread_term
        )
        return np.concatenate(
            [-(precision * dlog_sd) @ d_mean, (dlog_sd * d_spread) @ self.hour_smooth]
        )


class Mode(NamedTuple):
    """Optimal coefficients for fixed smoothing parameters, with the negative restricted log-likelihood."""

    log_smoothing: np.ndarray
    coefficients: np.ndarray
    hessian: np.ndarray
    criterion: float
    converged: bool


def fit_reweighted(
    likelihood: Likelihood, smoothing: float, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean coefficients and hourly SDs after ``passes`` iterations of reweighted least squares."""
    sd = np.ones(len(likelihood.cells))
    for _ in range(passes):
        mean, sd = likelihood.least_squares(
            sd, smoothing * _PENALISED.sum(axis=0)[MEAN]
        )
    return mean, sd


def fit(likelihood: Likelihood, tolerance: float = 1e-3) -> VolumeFit:
    """Fit the model, optimising the smoothing parameters until the REML gradient is within ``tolerance`` of zero."""
    mode = find_mode(likelihood, *likelihood.starting_point)
    lower_bound = mode.log_smoothing - _SMOOTHING_RANGE
    upper_bound = mode.log_smoothing + _SMOOTHING_RANGE
    for iteration in range(_MAX_ITERATIONS):
        gradient, hessian = _smoothing_derivatives(likelihood, mode)
        is_free = np.where(
            gradient > 0,
            mode.log_smoothing > lower_bound,
            mode.log_smoothing < upper_bound,
        )
        unconverged = is_free & (np.abs(gradient) > tolerance)
        if not unconverged.any():
            break
        step = np.zeros(3)
        step[unconverged] = _compute_newton_step(
            gradient[unconverged], hessian[np.ix_(unconverged, unconverged)]
        )[0]
        step *= min(1, _MAX_SMOOTHING_STEP / np.abs(step).max())
        for step_size in _STEP_SIZES:
            trial_log_smoothing = np.clip(
                mode.log_smoothing + step_size * step, lower_bound, upper_bound
            )
            trial = find_mode(likelihood, trial_log_smoothing, mode.coefficients)
            if trial.converged and trial.criterion < mode.criterion:
                mode = trial
                break
        else:
            break

    smoothing = np.exp(mode.log_smoothing)
    coefficient_edf = 1 - np.diag(np.linalg.inv(mode.hessian)) * (
        smoothing @ _PENALISED
    )
    edf = np.array([coefficient_edf[term].sum() for term in (TREND, CURVE, SPREAD)])
    return VolumeFit(
        mode.coefficients,
        smoothing,
        edf,
        iteration,
        mode.converged and not unconverged.any(),
    )


def find_mode(
    likelihood: Likelihood, log_smoothing: np.ndarray, coefficients: np.ndarray
) -> Mode:
    """Maximise the penalised likelihood using damped Newton steps, starting from ``coefficients``."""
    penalty = np.exp(log_smoothing) @ _PENALISED

    def evaluate_objective(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, gradient, hessian = likelihood.derivatives(beta)
        return (
            value + penalty @ (beta * beta) / 2,
            gradient + penalty * beta,
            hessian + np.diag(penalty),
        )

    value, gradient, hessian = evaluate_objective(coefficients)
    for _ in range(_MAX_ITERATIONS):
        step, posdef_hessian, log_determinant = _compute_newton_step(gradient, hessian)
        squared_decrement = -gradient @ step
        if squared_decrement < 1e-13:
            break
        step *= _MAX_SPREAD_STEP / max(
            _MAX_SPREAD_STEP, np.abs(likelihood.hour_smooth @ step[SPREAD]).max()
        )
        for step_size in _STEP_SIZES:
            trial = evaluate_objective(coefficients + step_size * step)
            if trial[0] < value + 1e-11 * likelihood.cells.sum():
                coefficients, (value, gradient, hessian) = (
                    coefficients + step_size * step,
                    trial,
                )
                break
        else:
            break
    criterion = value + (log_determinant - _RANK * log_smoothing.sum()) / 2
    return Mode(
        log_smoothing,
        coefficients,
        posdef_hessian,
        criterion,
        bool(squared_decrement < 1e-6),
    )


def _smoothing_derivatives(
    likelihood: Likelihood, mode: Mode
) -> tuple[np.ndarray, np.ndarray]:
    """Return the criterion's exact gradient and approximate Hessian with respect to the log smoothing parameters."""
    covariance = np.linalg.inv(mode.hessian)
    penalties = np.exp(mode.log_smoothing)[:, None] * _PENALISED
    penalty_grads = penalties * mode.coefficients
    jacobian = -penalty_grads @ covariance
    direct_term = (
        penalty_grads @ mode.coefficients + penalties @ np.diag(covariance)
    ) / 2
    # The coefficients depend on the smoothing parameters, which also changes the Hessian in the criterion.
    gradient = (
        direct_term
        + (jacobian @ likelihood.trace_gradient(mode.coefficients, covariance) - _RANK)
        / 2
    )
    return (
        gradient,
        np.diag(direct_term)
        + jacobian @ penalty_grads.T
        - penalties @ covariance**2 @ penalties.T / 2,
    )


def _compute_newton_step(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the Newton step, the Hessian used (made positive definite if needed) and its log determinant."""
    try:
        cholesky_factor = np.linalg.cholesky(hessian)
    except np.linalg.LinAlgError:
        diagonal_scale = np.sqrt(np.abs(np.diag(hessian)) + 1e-12)
        scale = np.outer(diagonal_scale, diagonal_scale)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian / scale)
        hessian = (
            (eigenvectors * np.maximum(np.abs(eigenvalues), 1e-8))
            @ eigenvectors.T
            * scale
        )
        cholesky_factor = np.linalg.cholesky(hessian)
    return (
        -np.linalg.solve(hessian, gradient),
        hessian,
        2 * np.log(np.diag(cholesky_factor)).sum(),
    )

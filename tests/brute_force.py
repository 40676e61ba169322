"""Brute-force reference implementations of the models. They use row-level data and share no code with the library."""

from collections import defaultdict

import numpy as np

from tests.support import FIRST_DAY, run_sql

KNOTS = np.linspace(0, 1, 10)
HOURS = np.arange(1, 25)


def _build_truncated_power_basis(x: np.ndarray, bend: bool = False) -> np.ndarray:
    """Return the truncated power basis for natural cubic splines, or its second derivative if ``bend`` is true."""
    # Use extended precision because the cubic terms nearly cancel far beyond the knots.
    knot_offsets = np.maximum(x.astype(np.longdouble)[:, None] - KNOTS, 0)
    cubic_terms = 6 * knot_offsets if bend else knot_offsets**3
    divided_diffs = (cubic_terms[:, :-1] - cubic_terms[:, -1:]) / (
        np.longdouble(1) - KNOTS[:-1]
    )
    linear_terms = (
        np.zeros((len(x), 2)) if bend else np.column_stack([np.ones(len(x)), x])
    )
    return np.column_stack(
        [linear_terms, divided_diffs[:, :-1] - divided_diffs[:, -1:]]
    ).astype(float)


def build_knot_basis(x, bend: bool = False) -> np.ndarray:
    return _build_truncated_power_basis(
        np.asarray(x, dtype=float), bend
    ) @ np.linalg.inv(_build_truncated_power_basis(KNOTS))


def compute_penalty_root() -> np.ndarray:
    """Return ``R`` such that ``|R b|**2`` is the integrated squared second derivative, using exact Gauss quadrature."""
    midpoints = (KNOTS[:-1] + KNOTS[1:]) / 2
    nodes = np.concatenate([midpoints + sign / 18 / np.sqrt(3) for sign in (-1, 1)])
    return build_knot_basis(nodes, bend=True) / np.sqrt(18)


def fit_volume_irls(
    day: np.ndarray, hour: np.ndarray, n: np.ndarray, smoothing: float = 0.001
):
    """Return each cell's fitted mean and standard deviation after five iterations of reweighted least squares."""
    design = np.hstack(
        [
            build_knot_basis((day - day.min()) / np.ptp(day)),
            build_knot_basis((hour - 1) / 23),
        ]
    )
    penalty = np.sqrt(smoothing) * np.kron(np.eye(2), compute_penalty_root())
    sd = np.ones(len(n))
    for _ in range(5):
        stacked = np.vstack([design / sd[:, None], penalty])
        mean = (
            design
            @ np.linalg.lstsq(
                stacked, np.append(n / sd, np.zeros(len(penalty))), rcond=1e-11
            )[0]
        )
        for h in set(hour):
            sd[hour == h] = 0.01 + np.sqrt(np.mean((n - mean)[hour == h] ** 2))
    return mean, sd


def occupancy(day: np.ndarray, hour: np.ndarray, smoothing: float):
    """Fit the occupancy model on one binary label per day and hour.

    Returns the 24 hourly probabilities, deviance, effective degrees of freedom and UBRE score.
    """
    occupied = set(zip(day, hour))
    labels = np.array([(d, h) in occupied for d in sorted(set(day)) for h in HOURS])
    hour_basis = build_knot_basis((HOURS - 1) / 23)
    design = np.tile(hour_basis, (len(set(day)), 1))
    penalty = (
        smoothing * compute_penalty_root().T @ compute_penalty_root()
        + 0.001 * hour_basis.T @ hour_basis
    )
    coefficients = np.zeros(10)
    for _ in range(40):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        information = (design.T * probability * (1 - probability)) @ design
        score = design.T @ (labels - probability) - penalty @ coefficients
        coefficients += np.linalg.solve(information + penalty, score)
    deviance = -2 * np.log(np.where(labels, probability, 1 - probability)).sum()
    edf = np.trace(np.linalg.solve(information + penalty, information))
    return probability[:24], deviance, edf, (deviance + 2 * edf) / len(labels) - 1


def load_cells_by_hospital(data_dir: str) -> dict[str, np.ndarray]:
    """Map each hospital in ``arrivals`` to an array with three rows: day offset from `FIRST_DAY`, hour and count."""
    sql = f"""
        SELECT hospital, arrival_date - DATE '{FIRST_DAY}', arrival_hour, count(*) FROM arrivals
        WHERE hospital IS NOT NULL AND arrival_date IS NOT NULL AND arrival_hour BETWEEN 1 AND 24 GROUP BY ALL"""
    cells = defaultdict(list)
    for hospital, *cell in run_sql(sql, data_dir).fetchall():
        cells[hospital].append(cell)
    return {hospital: np.array(sorted(rows)).T for hospital, rows in cells.items()}


def filter_eligible_hospitals(cells: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {
        hospital: rows
        for hospital, rows in cells.items()
        if min(len(set(rows[0])), len(set(rows[1]))) >= 10
    }

"""Sufficient statistics of the volume model.

The hour curve and the standard deviation depend only on the hour, so the likelihood needs just one 11 x 11
Gram matrix per hour: the sum of ``v v'`` over that hour's cells, where ``v`` is the ten trend basis columns
followed by the count. Any residual sum of squares is a quadratic form in that matrix.
"""

from math import comb
from typing import NamedTuple

import numpy as np

from arrivalcast.solvers.basis import NUM_INTERVALS, PIECES, BASIS_SIZE, SMOOTH_AT_KNOTS

_POWERS = np.arange(4)
_BINOMIALS = np.array([[comb(power, k) for k in _POWERS] for power in _POWERS])


class HourMoments(NamedTuple):
    """Sufficient statistics, with one entry per hour that has observations.

    Counts in ``gram`` are centred on the hour's ``level``, their rounded mean. This keeps residuals
    numerically accurate when the counts are large or constant.
    """

    hours: np.ndarray
    level: np.ndarray
    gram: np.ndarray

    @property
    def cells(self) -> np.ndarray:
        return self.gram[:, 0, 0].round()

    @property
    def average(self) -> np.ndarray:
        return self.level + self.gram[:, 0, -1] / self.cells


def from_power_sums(rows: np.ndarray, span: int) -> HourMoments:
    """Compute moments in the cubic basis from the output of `arrivalcast.models.statistics.power_sums`.

    Args:
        rows: one row per hour and knot interval, holding those two keys, then the sums of ``j**0 .. j**6``,
            ``n * j**0 .. n * j**3`` and ``n**2``, where ``j`` is the offset from the interval's first day.
        span: days from the first cell date to the last.
    """
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    hours, starts, hour_indices = np.unique(
        rows[:, 0].astype(int), return_index=True, return_inverse=True
    )
    day_sums = rows[:, 2:9]
    count_sums = rows[:, 9:13]
    square_sums = rows[:, 13]
    level = (
        np.add.reduceat(count_sums[:, 0], starts)
        / np.add.reduceat(day_sums[:, 0], starts)
    ).round()
    offset = level[hour_indices]

    products = np.empty((len(rows), 5, 5))
    products[:, :4, :4] = day_sums[:, _POWERS[:, None] + _POWERS]
    products[:, :4, 4] = products[:, 4, :4] = (
        count_sums - offset[:, None] * day_sums[:, :4]
    )
    products[:, 4, 4] = square_sums - offset * (
        2 * count_sums[:, 0] - offset * day_sums[:, 0]
    )

    transforms = _power_to_spline_transforms(span)[rows[:, 1].astype(int)]
    return HourMoments(
        hours, level, np.add.reduceat(transforms.mT @ products @ transforms, starts)
    )


def _power_to_spline_transforms(span: int) -> np.ndarray:
    """Build one matrix per interval that maps ``(1, j, j**2, j**3, n)`` to the spline basis columns and ``n``."""
    intervals = np.arange(BASIS_SIZE)
    step = NUM_INTERVALS / span
    origin = np.ceil(intervals * span / NUM_INTERVALS) * step - intervals
    expansion = (
        _BINOMIALS
        * origin[:, None, None] ** np.abs(_POWERS[:, None] - _POWERS)
        * step**_POWERS
    )
    result = np.zeros((BASIS_SIZE, 5, BASIS_SIZE + 1))
    result[:, :4, :BASIS_SIZE] = expansion.mT @ PIECES[1:] @ SMOOTH_AT_KNOTS
    result[:, 4, BASIS_SIZE] = 1
    return result


def from_counts(counts: np.ndarray, trend_basis: np.ndarray) -> HourMoments:
    """Compute moments from a day-by-hour count matrix and any trend basis with one row per day."""
    columns = np.flatnonzero(counts.any(axis=0))
    level = (
        counts[:, columns].sum(axis=0) / np.count_nonzero(counts[:, columns], axis=0)
    ).round()
    gram = []
    for hour_counts, offset in zip(counts.T[columns], level):
        v = np.column_stack([trend_basis, hour_counts - offset])[hour_counts > 0]
        gram.append(v.T @ v)
    return HourMoments(columns + 1, level, np.array(gram))


def to_knot_basis(moments: HourMoments) -> np.ndarray:
    """Convert cubic-basis moments to ``v = (1, B1 .. B9, n)``, where ``Bk`` is the cardinal spline of knot ``k``."""
    at_knots = np.eye(BASIS_SIZE)
    at_knots[:, 0] = 1
    transform = np.zeros_like(moments.gram)
    transform[:, :BASIS_SIZE, :BASIS_SIZE] = np.linalg.solve(SMOOTH_AT_KNOTS, at_knots)
    transform[:, 0, BASIS_SIZE] = moments.level
    transform[:, BASIS_SIZE, BASIS_SIZE] = 1
    return transform.mT @ moments.gram @ transform

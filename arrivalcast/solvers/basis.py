"""Spline bases of dimension ten.

A *smooth* is a basis with the columns ``1, x`` followed by eight penalised columns, scaled so that a curve's
integrated squared second derivative equals the sum of squares of its eight penalised coefficients. This makes
the curvature penalty diagonal for every spline type.
"""

import numpy as np

BASIS_SIZE = 10
NUM_INTERVALS = BASIS_SIZE - 1
PENALISED_MASK = np.arange(BASIS_SIZE) >= 2


def _natural_splines() -> tuple[np.ndarray, np.ndarray]:
    """Compute the polynomial pieces and curvature penalty of natural cubic splines (Wood 2017, section 5.3.1)."""
    values = np.eye(BASIS_SIZE)
    second_diffs = np.diff(values, 2, axis=0)
    tridiagonal = (
        4 * np.eye(BASIS_SIZE - 2)
        + np.eye(BASIS_SIZE - 2, k=1)
        + np.eye(BASIS_SIZE - 2, k=-1)
    ) / 6
    curvature = np.pad(np.linalg.solve(tridiagonal, second_diffs), ((1, 1), (0, 0)))
    slopes = np.diff(values, axis=0) - (2 * curvature[:-1] + curvature[1:]) / 6
    interior = np.stack(
        [values[:-1], slopes, curvature[:-1] / 2, np.diff(curvature, axis=0) / 6],
        axis=1,
    )
    zeros = np.zeros(BASIS_SIZE)
    left_tail = [values[0] - slopes[0], slopes[0], zeros, zeros]
    right_tail = [values[-1], np.arange(4) @ interior[-1], zeros, zeros]
    return (
        np.concatenate([[left_tail], interior, [right_tail]]),
        second_diffs.T @ curvature[1:-1] * NUM_INTERVALS**3,
    )


# PIECES[piece, power, knot] is a coefficient of the spline that is 1 at that knot and 0 at the others, in a
# local coordinate that runs from 0 to 1 across one interval. The first and last pieces extrapolate linearly.
PIECES, PENALTY = _natural_splines()


def _normalize_penalty(penalty: np.ndarray) -> np.ndarray:
    """Return the eight penalised eigenvectors of ``penalty``, each scaled to unit penalty."""
    eigenvalues, eigenvectors = np.linalg.eigh(penalty)
    rank = PENALISED_MASK.sum()
    return eigenvectors[:, -rank:] / np.sqrt(eigenvalues[-rank:])


# The cubic basis columns evaluated at the knots.
SMOOTH_AT_KNOTS = np.column_stack(
    [
        np.ones(BASIS_SIZE),
        np.linspace(-0.5, 0.5, BASIS_SIZE),
        _normalize_penalty(PENALTY),
    ]
)


def cubic_smooth(x: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Evaluate the cubic regression spline basis at ``x``, with knots evenly spaced over the range of ``seen``."""
    position = (x - seen.min()) / np.ptp(seen) * NUM_INTERVALS
    interval = np.clip(np.floor(position), -1, NUM_INTERVALS).astype(int)
    powers = np.vander(position - interval, 4, increasing=True)
    return np.einsum("ip,ipk->ik", powers, PIECES[interval + 1]) @ SMOOTH_AT_KNOTS


def thin_plate_smooth(x: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Evaluate the thin-plate regression spline basis (Wood 2003) at ``x``. ``seen`` must be strictly increasing."""
    x, knots = ((values - seen.mean()) / np.ptp(seen) for values in (x, seen))
    eigenvectors = _leading_eigenvectors(knots)
    # Weights orthogonal to linear functions make the curve linear beyond the boundary knots.
    constraints = eigenvectors.T @ np.vander(knots, 2)
    weights = eigenvectors @ np.linalg.qr(constraints, mode="complete").Q[:, 2:]
    weights = weights @ _normalize_penalty(
        weights.T @ _radial_sums(knots, knots, weights)
    )
    return np.column_stack([np.ones(len(x)), x, _radial_sums(x, knots, weights)])


def _radial_sums(x: np.ndarray, knots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply the kernel matrix ``|x - knot|**3 / 12`` by ``weights`` in linear time.

    On either side of ``x`` the kernel is a cubic in the knot, so four prefix sums replace the dense matrix.
    """
    split_indices = np.searchsorted(knots, x)
    total = np.zeros((len(x), weights.shape[1]))
    for power, factor in enumerate((1, -3, 3, -1)):
        prefix_sums = np.pad(
            np.cumsum(weights * knots[:, None] ** power, axis=0), ((1, 0), (0, 0))
        )
        total += (
            factor
            * x[:, None] ** (3 - power)
            * (2 * prefix_sums[split_indices] - prefix_sums[-1])
        )
    return total / 12


def _leading_eigenvectors(knots: np.ndarray, passes: int = 6) -> np.ndarray:
    """Find the kernel's top ten eigenvectors. The spectrum decays quickly, so a few power iterations suffice."""
    size = len(knots)
    subspace = np.cos(
        np.pi
        * np.outer((np.arange(size) + 0.5) / size, np.arange(min(size, 3 * BASIS_SIZE)))
    )
    for _ in range(passes):
        subspace = np.linalg.qr(_radial_sums(knots, knots, subspace)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        subspace.T @ _radial_sums(knots, knots, subspace)
    )
    return subspace @ eigenvectors[:, np.argsort(-np.abs(eigenvalues))[:BASIS_SIZE]]

"""Evaluate natural cubic splines in the JVM, using the piecewise polynomials from `arrivalcast.solvers.basis`."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import floor, from_json, greatest, least, lit

from arrivalcast.solvers.basis import NUM_INTERVALS, PIECES, BASIS_SIZE


def evaluate_spline(coefficients: Column, x: Column) -> Column:
    """Evaluate a spline at ``x``, given its polynomial coefficients as ``coefficients[piece][power]``."""
    interval = greatest(
        least(floor(x * NUM_INTERVALS), lit(NUM_INTERVALS)), lit(-1)
    ).cast("int")
    t = x * NUM_INTERVALS - interval
    cubic = coefficients[interval + 1]
    return cubic[0] + t * (cubic[1] + t * (cubic[2] + t * cubic[3]))


def spline_basis(x: Column) -> list[Column]:
    """Evaluate the ten basis splines. Each is 1 at one of the evenly spaced knots in [0, 1] and 0 at the others."""
    tables = (json.dumps(PIECES[:, :, knot].tolist()) for knot in range(BASIS_SIZE))
    return [
        evaluate_spline(from_json(lit(table), "array<array<double>>"), x)
        for table in tables
    ]

"""Build model tables with one row per series, including series that could not be fitted.

``status`` is ``fitted`` or a failure reason (``no_cells``, ``too_few_dates``, ``too_few_hours``, ``fit_failed``),
in which case the model columns are null. The ``hour_*`` arrays have one entry per hour of the day:

* ``hour_cells``, ``hour_average``: the number of training cells and their unweighted mean count;
* ``hour_mean``: the fitted mean on the last cell date, extrapolated from there by ``daily_slope``;
* ``hour_sd``: the fitted standard deviation;
* ``hour_probability``: the fitted probability of at least one arrival.

The trend before the last cell date is stored relative to that date. A cubic trend is stored as a piecewise polynomial
in ``trend``. A thin-plate trend has a knot at every date and is stored in ``trend_by_day``, starting from the day
before the first cell.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrivalcast.models.statistics import day_matrix, occupied_days, power_sums
from arrivalcast.settings import BY_HOSPITAL
from arrivalcast.solvers import series as solvers

_CELLS_SCHEMA = "hour_cells array<bigint>"
_CURVES_SCHEMA = "hour_mean array<double>, hour_sd array<double>, daily_slope double, trend array<array<double>>"
_VOLUME_SCHEMA = (
    f"{_CURVES_SCHEMA}, trend_by_day array<double>, hour_average array<double>, "
    "volume_fit struct<converged boolean, steps int, smoothing array<double>, edf array<double>>"
)
_OCCUPANCY_SCHEMA = "hour_probability array<double>, occupancy_fit struct<converged boolean, smoothing double, edf double>"
_LEVELS_SCHEMA = "levels array<struct<hour_probability array<double>, deviance double, edf double, ubre double>>"

MODEL_SCHEMA = f"{_CELLS_SCHEMA}, {_VOLUME_SCHEMA}, {_OCCUPANCY_SCHEMA}"


class Smooth(NamedTuple):
    """A spline type: the function that computes its volume model's statistics, and its solvers."""

    statistics: Callable[[DataFrame, Sequence[str]], DataFrame]
    volume: solvers.Solver
    occupancy: solvers.Solver
    both: solvers.Solver


SMOOTHS = {
    "cubic": Smooth(
        power_sums, solvers.cubic_volume, solvers.cubic_occupancy, solvers.cubic_models
    ),
    "thin_plate": Smooth(
        day_matrix,
        solvers.thin_plate_volume,
        solvers.thin_plate_occupancy,
        solvers.thin_plate_models,
    ),
}


def fit_models(
    days: DataFrame, series: Sequence[str] = BY_HOSPITAL, smooth: str = "cubic"
) -> DataFrame:
    """Fit the volume and occupancy models of every series, estimating their smoothing parameters.

    Args:
        days: the result of `arrivalcast.operators.counts.daily_counts`.
        smooth: ``cubic`` regression splines, or the ``thin_plate`` splines that single-machine GAM software
            uses by default.
    """
    spline = _smooth(smooth)
    return apply_solver(spline.statistics(days, series), spline.both, MODEL_SCHEMA)


def fit_volume(
    days: DataFrame, series: Sequence[str] = BY_HOSPITAL, smooth: str = "cubic"
) -> DataFrame:
    """Fit only the mean and standard deviation of the hourly count, given at least one arrival."""
    spline = _smooth(smooth)
    return apply_solver(
        spline.statistics(days, series),
        spline.volume,
        f"{_CELLS_SCHEMA}, {_VOLUME_SCHEMA}",
    )


def fit_occupancy(
    days: DataFrame, series: Sequence[str] = BY_HOSPITAL, smooth: str = "cubic"
) -> DataFrame:
    """Fit only the probability of at least one arrival."""
    return apply_solver(
        occupied_days(days, series),
        _smooth(smooth).occupancy,
        f"{_CELLS_SCHEMA}, {_OCCUPANCY_SCHEMA}",
    )


def fit_volume_at(days: DataFrame, smoothing: float, passes: int = 5) -> DataFrame:
    """Fit the mean volume with fixed smoothing, reweighting each hour by its residuals from the previous pass."""
    if smoothing <= 0 or passes < 1:
        raise ValueError("smoothing and passes must be positive")
    solver = partial(solvers.reweighted_volume, smoothing=smoothing, passes=passes)
    return apply_solver(power_sums(days), solver, _CURVES_SCHEMA)


def fit_occupancy_at(days: DataFrame, smoothing: Sequence[float]) -> DataFrame:
    """Fit occupancy for each ``smoothing`` value, returning one row per fitted hospital and ``level`` (list index).

    Each row has the fit's ``deviance``, ``edf`` and ``ubre``; ``chosen`` flags the level with the lowest risk.
    """
    solver = partial(solvers.occupancy_levels, smoothing=list(smoothing))
    fitted_df = fitted(
        apply_solver(
            occupied_days(days),
            solver,
            f"{_CELLS_SCHEMA}, {_LEVELS_SCHEMA}, best_level int",
        )
    )
    levels_df = fitted_df.select("*", posexplode("levels").alias("level", "fit"))
    is_best_level = col("level") == col("best_level")
    return levels_df.select(
        "hospital",
        "dates",
        "hour_cells",
        "level",
        "fit.*",
        is_best_level.alias("chosen"),
    )


def fitted(models: DataFrame) -> DataFrame:
    return models.where(col("status") == solvers.FITTED)


def get_unfitted_models(models: DataFrame) -> DataFrame:
    return models.where(col("status") != solvers.FITTED)


def converged() -> Column:
    """Return whether both fits in a `fit_models` row converged within their step limits, or null if it is unfitted."""
    return col("volume_fit.converged") & col("occupancy_fit.converged")


def apply_solver(
    statistics_df: DataFrame, solver: solvers.Solver, result_schema: str
) -> DataFrame:
    """Run ``solver`` on every ready series, replacing the ``statistics`` column with the solver's output columns."""
    schema = StructType(
        [*statistics_df.drop("statistics").schema, *StructType.fromDDL(result_schema)]
    )
    return statistics_df.mapInArrow(
        partial(solvers.solve_batches, solver=solver, output=to_arrow_schema(schema)),
        schema,
    )


def _smooth(name: str) -> Smooth:
    if name not in SMOOTHS:
        raise ValueError(f"smooth must be one of {list(SMOOTHS)}, got {name!r}")
    return SMOOTHS[name]

"""Aggregate each series into one row of sufficient statistics for model fitting.

``days`` is the result of `arrivalcast.operators.counts.daily_counts`. Every output table has the ``series``
columns and `SUMMARY_SCHEMA`; solver inputs also have a flat array of doubles called ``statistics``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    flatten,
    floor,
    greatest,
    lit,
    unix_date,
    when,
)

from arrivalcast.functions.calendar import build_hourly_array
from arrivalcast.operators.counts import explode_hourly_counts
from arrivalcast.operators.horizon import span_aggregates
from arrivalcast.operators.partitioning import spread
from arrivalcast.settings import BY_HOSPITAL
from arrivalcast.solvers.basis import NUM_INTERVALS, BASIS_SIZE
from arrivalcast.solvers.series import READY

SUMMARY_SCHEMA = (
    "start_date date, last_date date, first_cell_date date, last_cell_date date, "
    "dates bigint, cells bigint, arrivals bigint, hours bigint, span int, status string"
)


def summarize_series(
    days: DataFrame, series: Sequence[str] = BY_HOSPITAL, **aggregates: Column
) -> DataFrame:
    """Aggregate ``days`` into one summary row per series, including any additional ``aggregates``."""
    agg_exprs = (
        expr.alias(name) for name, expr in (_summary_aggregates() | aggregates).items()
    )
    return _with_status(days.groupBy(*series).agg(*agg_exprs))


def fit_readiness(days: DataFrame, series: Sequence[str] = BY_HOSPITAL) -> DataFrame:
    """Count each series' invalid rows and report whether its valid rows cover enough dates and hours to fit."""
    invalid_count = col("row_count") - col("total_n")
    counts = {
        "row_count": F.sum("row_count"),
        "undated_rows": F.sum(when(col("date").isNull(), invalid_count).otherwise(0)),
        "hourless_rows": F.sum(
            when(col("date").isNotNull(), invalid_count).otherwise(0)
        ),
    }
    return summarize_series(days, series, **counts).select(
        *series, *counts, "cells", "dates", "hours", "status"
    )


def occupied_days(days: DataFrame, series: Sequence[str] = BY_HOSPITAL) -> DataFrame:
    """Compute the occupancy model's statistics: for each hour, the number of days with at least one arrival."""
    occupied_counts = build_hourly_array("count_if(element_at(hourly, {hour}) > 0)")
    return summarize_series(
        spread(days, series), series, statistics=occupied_counts.cast("array<double>")
    )


def power_sums(days: DataFrame, series: Sequence[str] = BY_HOSPITAL) -> DataFrame:
    """Compute the cubic volume model's statistics: at most 240 x 14 values, regardless of history length.

    Between two knots the trend is a cubic in the day, so products of spline columns need not be computed row by
    row: twelve power sums per hour and knot interval determine all 66 of them. The summands are integers,
    which doubles add exactly up to 2**53, so the fit does not depend on row order.
    """
    summary_aggs = _summary_aggregates()
    series_window = Window.partitionBy(*series)
    enriched_df = spread(days, series).withColumns(
        {name: expr.over(series_window) for name, expr in summary_aggs.items()}
    )

    day_index = datediff("date", "first_cell_date")
    span = greatest(datediff("last_cell_date", "first_cell_date"), lit(1))
    interval = floor(day_index * NUM_INTERVALS / span)
    binned_df = enriched_df.withColumns(
        {"piece": interval, "j": day_index - ceil(interval * span / NUM_INTERVALS)}
    )

    powers = ["1D" + " * j" * power for power in range(7)]
    sums = (
        F.expr(f"sum({term})")
        for term in (*powers, *(f"{power} * n" for power in powers[:4]), "1D * n * n")
    )
    interval_sums_df = (
        explode_hourly_counts(binned_df)
        # Keep zero-count hours for series without cells, so that they still get a status row.
        .filter((col("n") > 0) | (col("cells") == 0))
        .groupBy(*series, *summary_aggs, "hour", "piece")
        .agg(array("hour", "piece", *sums).alias("sums"))
    )
    statistics = flatten(collect_list("sums")).alias("statistics")
    return _with_status(
        interval_sums_df.groupBy(*series, *summary_aggs).agg(statistics)
    )


def day_matrix(days: DataFrame, series: Sequence[str] = BY_HOSPITAL) -> DataFrame:
    """Collect each active day's epoch day and 24 hourly counts, for a basis that depends on the observed dates.

    The size is at most 73 kB per series per year of history, regardless of the number of arrivals.
    """
    day_row = array_prepend(
        col("hourly").cast("array<double>"), unix_date("date").cast("double")
    )
    active_rows = collect_list(when(col("total_n") > 0, day_row))
    return summarize_series(
        spread(days, series), series, statistics=flatten(active_rows)
    )


def _summary_aggregates() -> dict[str, Column]:
    return span_aggregates() | {
        "dates": count(when(col("total_n") > 0, True)),
        "cells": F.sum(bit_count("occupied_bits")),
        "arrivals": F.sum("total_n"),
        "hour_bits": bit_or("occupied_bits"),
    }


def _with_status(summaries: DataFrame) -> DataFrame:
    # A spline needs at least as many distinct values as it has basis functions.
    status = (
        when(col("cells") == 0, "no_cells")
        .when(col("dates") < BASIS_SIZE, "too_few_dates")
        .when(bit_count("hour_bits") < BASIS_SIZE, "too_few_hours")
        .otherwise(READY)
    )
    return summaries.withColumns(
        {
            "hours": bit_count("hour_bits").cast("bigint"),
            "span": datediff("last_cell_date", "first_cell_date"),
            "status": status,
        }
    ).drop("hour_bits")

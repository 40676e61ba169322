"""Compute each series' date range and generate the future hours to forecast."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence, when

from arrivalcast.functions.calendar import all_hours, day_offsets, shift_for_hour
from arrivalcast.operators.partitioning import spread
from arrivalcast.settings import (
    BY_HOSPITAL,
    DEFAULT_POLICY,
    HORIZON_DAYS,
    StaffingPolicy,
)
from arrivalcast.storage.scratch import materialize


def span_aggregates() -> dict[str, Column]:
    """Return aggregates over daily counts for a series' first and last date with any row, and with a cell."""
    cell_date = when(col("total_n") > 0, col("date"))
    return {
        "start_date": F.min("date"),
        "last_date": F.max("date"),
        "first_cell_date": F.min(cell_date),
        "last_cell_date": F.max(cell_date),
    }


def compute_date_spans(
    day_counts: DataFrame, series_keys: Sequence[str] = BY_HOSPITAL
) -> DataFrame:
    """Compute `span_aggregates` for each series with at least one non-null date."""
    spans = day_counts.groupBy(*series_keys).agg(
        *(expr.alias(name) for name, expr in span_aggregates().items())
    )
    return spans.filter(col("start_date").isNotNull())


def validate_horizon(horizon: int) -> None:
    """Raise an error if ``horizon`` is under one day. Spark would otherwise generate a descending date sequence."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one day, got {horizon}")


def forecast_date(horizon: int = HORIZON_DAYS) -> Column:
    """Return the last date to forecast. The horizon starts after the series' own last cell, however old it is."""
    validate_horizon(horizon)
    return date_add("last_cell_date", horizon)


def forecast_end(spans: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return a single row with the latest forecast date across all series."""
    return spans.agg(F.max(forecast_date(horizon)).alias("forecast_end"))


def build_site_calendar(
    day_counts: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each hospital's observed date range and last forecast date, plus the latest forecast date overall."""
    spans = materialize(compute_date_spans(day_counts))
    return spans.select(
        "hospital",
        "start_date",
        "last_date",
        forecast_date(horizon).alias("forecast_date"),
        forecast_end(spans, horizon).scalar().alias("forecast_end"),
    )


def explode_horizon_days(spans: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Explode each row into one row per ``date`` in its horizon. A series without cells produces no rows."""
    return _explode_date_range(
        spans, date_add("last_cell_date", 1), forecast_date(horizon)
    )


def explode_period_days(spans: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Explode each row into one row per ``date`` from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(f"{last_day} is before {first_day}")
    return _explode_date_range(spans, lit(first_day), lit(last_day))


def explode_hours(df: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Explode each row into one row per ``hour`` of the day and add that hour's reporting ``shift``."""
    exploded = df.withColumn("hour", explode(all_hours()))
    return exploded.withColumn(
        "shift", shift_for_hour(col("hour"), policy.shift_starts)
    )


def forecast_grid(
    day_counts: DataFrame,
    horizon: int = HORIZON_DAYS,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Generate one row per hospital and future hour. Rows are exploded within partitions and not shuffled again."""
    horizon_days = explode_horizon_days(
        spread(compute_date_spans(day_counts), BY_HOSPITAL), horizon
    )
    return explode_hours(horizon_days, policy).select(
        "hospital", "date", "hour", "diffdate", "getx", "shift"
    )


def _explode_date_range(
    spans: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    exploded = spans.withColumn("date", explode(sequence(first_day, last_day)))
    return exploded.withColumns(day_offsets(col("date"), col("start_date")))

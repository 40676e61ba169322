"""Aggregate arrivals into counts. This is the only step whose cost scales with the number of input rows.

``events`` has one row per arrival, with ``date``, ``hour`` and the ``series_keys`` columns, normally just
``hospital``. A *cell* is a (series, date, hour) combination with at least one arrival.

`daily_counts` pre-aggregates events to one row per series and date before any shuffle. Every hospital then has
at most one row per calendar day regardless of volume, so downstream window functions and per-series groupings
are not affected by data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, posexplode, when, zeroifnull
from pyspark.sql.types import DateType, IntegralType, StringType

from arrivalcast.functions.calendar import (
    day_offsets,
    hour_bit,
    is_valid_hour,
    build_hourly_array,
)
from arrivalcast.operators.partitioning import join_lookup
from arrivalcast.settings import BY_HOSPITAL, HOURS

_INPUT_TYPES = {
    "hospital": (StringType, "a string"),
    "date": (DateType, "a date"),
    "hour": (IntegralType, "an integer"),
}


def validate_event_schema(
    events: DataFrame, series_keys: Sequence[str] = BY_HOSPITAL
) -> None:
    """Raise an error unless ``events`` has the columns and types required by the models."""
    required = [*series_keys, "date", "hour"]
    missing = [name for name in required if name not in events.columns]
    if missing:
        raise ValueError(
            f"the input lacks the columns {missing}; it has {events.columns}"
        )
    for name, (expected_type, description) in _INPUT_TYPES.items():
        if name in required and not isinstance(
            actual_type := events.schema[name].dataType, expected_type
        ):
            raise TypeError(
                f"{name} must be {description}, not {actual_type.simpleString()}"
            )


def select_sites(events: DataFrame, hospitals: Sequence[str]) -> DataFrame:
    return events.filter(col("hospital").isin(list(hospitals)))


def hourly_counts(
    events: DataFrame, series_keys: Sequence[str] = BY_HOSPITAL
) -> DataFrame:
    """Count arrivals as ``n`` per series, date and hour. ``events`` may be a streaming DataFrame."""
    valid_events = events.dropna(subset=[*series_keys, "date"]).filter(
        is_valid_hour(col("hour"))
    )
    return valid_events.groupBy(*series_keys, "date", "hour").agg(count("*").alias("n"))


def daily_counts(
    events: DataFrame, series_keys: Sequence[str] = BY_HOSPITAL
) -> DataFrame:
    """Aggregate arrivals to one row per series and date. ``events`` may be a streaming DataFrame.

    ``hourly`` holds the 24 counts, ``total_n`` their sum, and ``occupied_bits`` a bitmask of hours with arrivals.
    Rows without a valid hour or a date count only towards ``row_count``; the latter are grouped under a null date.
    """
    # In this form the 24 counters cost little more than one; ``count_if`` would first project 24 columns.
    hourly = build_hourly_array(
        "if(date IS NULL, 0, count(if(hour = {hour}, 1, NULL)))"
    )
    valid_hour = when(
        col("date").isNotNull() & is_valid_hour(col("hour")), col("hour").cast("int")
    )
    grouped = events.dropna(subset=list(series_keys)).groupBy(*series_keys, "date")
    return grouped.agg(
        hourly.alias("hourly"),
        count(valid_hour).alias("total_n"),
        zeroifnull(bit_or(hour_bit(valid_hour))).alias("occupied_bits"),
        count("*").alias("row_count"),
    )


def filter_active_days(day_counts: DataFrame) -> DataFrame:
    """Filter the output of `daily_counts` to days with at least one cell."""
    return day_counts.filter(col("total_n") > 0)


def explode_hourly_counts(day_counts: DataFrame) -> DataFrame:
    """Explode each day into 24 rows of ``hour`` and ``n``, including hours with no arrivals."""
    exploded = day_counts.select("*", posexplode("hourly").alias("hour", "n")).drop(
        "hourly"
    )
    return exploded.withColumn("hour", col("hour") + HOURS[0])


def cells(day_counts: DataFrame) -> DataFrame:
    """Explode daily counts into one row per hour with at least one arrival."""
    return explode_hourly_counts(day_counts).filter(col("n") > 0)


def day_index(events: DataFrame) -> DataFrame:
    """Return every dated arrival with its hospital's ``start_date`` and its offset from that date.

    Start dates are joined from a lookup, as a window over the raw rows would send a whole hospital to one task.
    """
    valid_events = events.filter(col("hospital").isNotNull() & col("date").isNotNull())
    start_dates = valid_events.groupBy("hospital").agg(
        F.min("date").alias("start_date"), count("*").alias("count")
    )
    with_start_date = join_lookup(
        valid_events, start_dates, "hospital", row_counts="count"
    )
    return with_start_date.withColumns(day_offsets(col("date"), col("start_date")))

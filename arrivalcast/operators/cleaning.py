"""Parse and clean raw registrations into events with a hospital, date and hour.

The input requires ``loc_name`` and ``patient_registration_time``; other columns are passed through. Every step
is a narrow transformation with no shuffle or Python UDF, and supports both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from arrivalcast.functions.calendar import calendar_fields, shift_for_clock_hour
from arrivalcast.functions.sites import first_matching_site
from arrivalcast.functions.timestamps import hour_index, registration_date, time_of_day
from arrivalcast.operators.partitioning import with_columns_once
from arrivalcast.schemas import LOCATION, REGISTRATION_TIME
from arrivalcast.settings import HistoryWindow


def parse_registrations(registrations: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Add ``hospital``, ``date`` and ``hour``, each null if it cannot be parsed. No rows are dropped."""
    raw_time = col(REGISTRATION_TIME)
    hospital = first_matching_site(col(LOCATION), sites)
    parsed_columns = {
        "hospital": hospital,
        "date": registration_date(raw_time),
        "hour": hour_index(raw_time),
    }
    return with_columns_once(registrations, parsed_columns)


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Drop rows with a null hospital or registration time. Rows with an unparseable time are kept."""
    return events.filter(
        col("hospital").isNotNull() & col(REGISTRATION_TIME).isNotNull()
    )


def filter_to_history_window(events: DataFrame, window: HistoryWindow) -> DataFrame:
    return events.filter(col("date").between(window.start, window.last_day))


def clean_registrations(
    registrations: DataFrame, sites: Sequence[str], window: HistoryWindow
) -> DataFrame:
    """Filter to rows with a known hospital and a date within ``window``, and add time and calendar columns.

    Rows are not deduplicated. A row with an unparseable time of day is kept with null ``hour`` and ``shift``: it
    is excluded from hourly counts, but shows that the hospital was open on that date.
    """
    events = filter_to_history_window(
        drop_incomplete(parse_registrations(registrations, sites)), window
    )
    return events.withColumns(
        {
            "time": time_of_day(col(REGISTRATION_TIME)),
            "shift": shift_for_clock_hour(col("hour") - 1),
            **calendar_fields(col("date")),
        }
    )


def with_reject_reason(
    registrations: DataFrame, sites: Sequence[str], window: HistoryWindow
) -> DataFrame:
    """Parse every row and add the first ``reason`` it is excluded from hourly counts, or null if it is valid."""
    reason = (
        when(col("hospital").isNull(), "no_site")
        .when(col(REGISTRATION_TIME).isNull(), "no_time")
        .when(col("date").isNull(), "bad_date")
        .when(col("date") < window.start, "before_history")
        .when(col("date") > window.last_day, "too_recent")
        .when(col("hour").isNull(), "bad_hour")
    )
    return parse_registrations(registrations, sites).withColumn("reason", reason)

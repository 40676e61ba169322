"""Parse registration times, which are wall-clock strings normally formatted as ``MM/dd/yyyy HH:mm:ss``.

Date and hour are parsed separately, so a row with a malformed time of day still has a date. No time-zone-aware
timestamps are used, so results are independent of the session time zone and daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    floor,
    length,
    lit,
    make_dt_interval,
    regexp_extract_all,
    replace,
    reverse,
    split_part,
    substring,
    substring_index,
    when,
)

_LEADING_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_CLOCK_HOURS = [f"{hour:02}" for hour in range(24)]

# Spreadsheets export timestamps as the number of days since this date.
_SERIAL_DATE_EPOCH = "1899-12-30"
_SERIAL_DATE_PATTERN = r"^[0-9]{1,5}(\.[0-9]+)?\z"
_HALF_SECONDS_PER_DAY = 2 * 86_400


def registration_date(text: Column) -> Column:
    """Parse the leading ``M/d/yyyy`` date, ignoring any trailing text. Return null if it is invalid."""
    month_and_day = substring_index(text, "/", 2)
    year = substring(text, length(month_and_day) + 2, 4)
    # Casting an ISO string is about twice as fast as parsing by pattern, and this runs on every raw row.
    iso = concat(year, lit("-"), replace(month_and_day, lit("/"), lit("-")))
    return when(text.rlike(_LEADING_DATE_PATTERN), iso.try_cast("date"))


def time_of_day(text: Column) -> Column:
    """Extract the time of day (characters 12-19) without validating it."""
    return substring(text, 12, 8)


def clock_hour(text: Column) -> Column:
    """Parse the hour (characters 12-13) as an integer, returning null unless it is 00 to 23."""
    digits = substring(text, 12, 2)
    return when(digits.isin(_CLOCK_HOURS), digits.try_cast("int"))


def hour_index(text: Column) -> Column:
    """Return the one-based hour (1-24) used by the models and reports."""
    return clock_hour(text) + 1


def is_serial_date(text: Column) -> Column:
    return text.rlike(_SERIAL_DATE_PATTERN)


def serial_to_timestamp(text: Column) -> Column:
    """Convert a spreadsheet serial date such as ``43101.5`` to wall-clock time, rounded half up to the second."""
    days = substring_index(text, ".", 1).try_cast("int")
    fraction_digits = regexp_extract_all(
        split_part(text, lit("."), lit(2)), lit("[0-9]"), 0
    )
    # Unlike floating-point arithmetic, long multiplication from the last digit is exact for any number of digits.
    half_seconds = aggregate(
        reverse(fraction_digits),
        lit(0).cast("bigint"),
        lambda carry, digit: floor(
            (digit.cast("int") * _HALF_SECONDS_PER_DAY + carry) / 10
        ),
    )
    elapsed = make_dt_interval(days=days, secs=floor((half_seconds + 1) / 2))
    return when(
        is_serial_date(text), lit(_SERIAL_DATE_EPOCH).cast("timestamp_ntz") + elapsed
    )

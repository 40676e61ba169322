"""Column expressions for hours, shifts, weeks and day offsets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    ceil,
    datediff,
    dayofyear,
    expr,
    lit,
    month,
    sequence,
    substring_index,
    when,
    year,
)

from arrivalcast.settings import HOURS

# Wall-clock start hours of the three hospital shifts.
CLOCK_SHIFT_STARTS = (7, 15, 23)
DAYS_PER_YEAR = 365


def all_hours() -> Column:
    """Return an array of the hours 1 to 24."""
    return sequence(lit(HOURS[0]), lit(HOURS[-1]))


def build_hourly_array(sql_template: str) -> Column:
    """Build an array by expanding a SQL template for each ``{hour}``, using one JVM call instead of hundreds."""
    return expr(f"array({', '.join(sql_template.format(hour=hour) for hour in HOURS)})")


def hour_bit(hour: Column) -> Column:
    """Return the bit that represents ``hour`` in a bitmask of hours."""
    return call_function("shiftleft", lit(1), hour)


def is_valid_hour(hour: Column) -> Column:
    return hour.between(HOURS[0], HOURS[-1])


def shift_for_hour(hour: Column, shift_starts: Sequence[int]) -> Column:
    """Map ``hour`` to shift 1, 2 or 3, preserving nulls. Shift 3 wraps around midnight."""
    first, second, third = shift_starts
    return (
        when((hour < first) | (hour >= third), 3)
        .when(hour < second, 1)
        .when(hour < third, 2)
    )


def shift_for_clock_hour(clock_hour: Column) -> Column:
    """Return the shift on duty during a clock hour (0-23)."""
    return shift_for_hour(clock_hour, CLOCK_SHIFT_STARTS)


def week_number(day_number: Column) -> Column:
    """Return the week number: 1 for days 1-7, 2 for days 8-14, and so on."""
    return ceil(day_number / 7).cast("int")


def year_and_week(day: Column) -> list[Column]:
    """Return ``year`` and ``week``, where weeks are seven-day blocks from 1 January rather than ISO weeks."""
    return [year(day).alias("year"), week_number(dayofyear(day)).alias("week")]


def year_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``, avoiding the time-zone-aware timestamp conversion in ``date_format``."""
    return substring_index(day.cast("string"), "-", 2)


def calendar_fields(day: Column) -> dict[str, Column]:
    """Return the columns ``year``, ``month``, ``yearmonth`` and ``days`` (day of year)."""
    return {
        "year": year(day),
        "month": month(day),
        "yearmonth": year_month(day),
        "days": dayofyear(day),
    }


def day_offsets(day: Column, start: Column) -> dict[str, Column]:
    """Return the time elapsed since ``start``: ``diffdate`` in days and ``getx`` in 365-day years."""
    offset = datediff(day, start)
    return {"diffdate": offset, "getx": offset / DAYS_PER_YEAR}

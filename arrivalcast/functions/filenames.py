"""Parse extract file names of the form ``<feed>_<year>_<month>_<day>.dat``."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_element_at,
    when,
)

EXTENSION = ".dat"

_DATE_CANDIDATE_PATTERN = "[0-9]+_[0-9]+_[0-9]+"
_YEAR_MONTH_DAY_PATTERN = r"^[0-9]{4}_[0-9]{1,2}_[0-9]{1,2}\z"


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def is_extract_file(path: Column, extension: str = EXTENSION) -> Column:
    """Check that a path relative to the inbound folder has the expected extension and is not in a subfolder."""
    return path.endswith(extension) & ~path.contains("/")


def delivery_date(name: Column) -> Column:
    """Parse the first ``<digits>_<digits>_<digits>`` in a file name as year, month and day. Return null if invalid."""
    date_text = regexp_extract(name, _DATE_CANDIDATE_PATTERN, 0)
    return when(
        date_text.rlike(_YEAR_MONTH_DAY_PATTERN),
        replace(date_text, lit("_"), lit("-")).try_cast("date"),
    )


def feed_group(name: Column, extension: str = EXTENSION) -> Column:
    """Strip the date suffix and extension from a file name. Names without that ending are returned unchanged."""
    return regexp_replace(
        name, rf"_{_DATE_CANDIDATE_PATTERN}{re.escape(extension)}\z", ""
    )


def admit_type(feed: Column, admit_types: Mapping[str, str]) -> Column:
    """Look up the admission type by exact feed name, returning null if none is configured."""
    if not admit_types:
        return lit(None).cast("string")
    lookup = map_from_arrays(lit(list(admit_types)), lit(list(admit_types.values())))
    return try_element_at(lookup, feed)

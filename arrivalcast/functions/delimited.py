"""Parse delimited lines whose column layout varies by source file. Shared by file, table and streaming readers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

DELIMITER = "|"
MISSING_VALUES = ("", "NA")

_QUOTE = '"'


def is_non_blank(line: Column) -> Column:
    """Check whether a line contains anything other than spaces."""
    return trim(line) != ""


def parse_header(header: Column, delimiter: str = DELIMITER) -> Column:
    return transform(split_fields(header, delimiter), _strip_quotes)


def split_fields(line: Column, delimiter: str = DELIMITER) -> Column:
    """Split a line on a single-character delimiter, except inside double quotes. Quotes are preserved."""
    separator = re.escape(delimiter)
    # Possessive quantifiers keep matching linear and avoid a stack overflow on very long fields.
    field_pattern = rf'((?:[^"{separator}]++|"[^"]*+"|")*+){separator}'
    quote_aware_split = regexp_extract_all(
        concat(line, lit(delimiter)), lit(field_pattern), 1
    )
    return when(line.contains(_QUOTE), quote_aware_split).otherwise(
        split(line, separator)
    )


def field_value(field: Column) -> Column:
    """Trim and unquote a field, returning null if it is empty or ``NA``."""
    value = _strip_quotes(field)
    return when(~value.isin(*MISSING_VALUES), value)


def extract_columns(
    fields: Column, positions: Column, names: Sequence[str]
) -> list[Column]:
    """Extract one column per name, using the corresponding field index in ``positions``. Index -1 yields null."""
    return [
        field_value(get(fields, positions[index])).alias(name)
        for index, name in enumerate(names)
    ]


def _strip_quotes(field: Column) -> Column:
    text = trim(field)
    unquoted = replace(
        substring(text, 2, length(text) - 2), lit(_QUOTE * 2), lit(_QUOTE)
    )
    return when(text.startswith(_QUOTE) & text.endswith(_QUOTE), unquoted).otherwise(
        text
    )

"""Catalogue, validate and parse delivered files.

These operators read the inbound folder in table form: ``files`` has ``file_id``, ``file_path``,
``header_line`` (null for an empty file) and ``received_at``; ``lines`` has ``line_id``, ``file_id`` and
``line_text``. For per-file results, lines are aggregated before they are joined to the files.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    lower,
    map_from_entries,
    nullifzero,
    posexplode,
    row_number,
    sequence,
    size,
    stack,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from arrivalcast.functions.delimited import (
    field_value,
    parse_header,
    is_non_blank,
    extract_columns,
    split_fields,
)
from arrivalcast.functions.filenames import (
    EXTENSION,
    admit_type,
    base_name,
    delivery_date,
    feed_group,
    is_extract_file,
)
from arrivalcast.operators.partitioning import join_lookup, with_columns_once
from arrivalcast.schemas import EXTRACT_COLUMNS, REQUIRED_COLUMNS

GATE_OPEN, NO_ROWS = "ok", "no_rows"


def tag_deliveries(
    files: DataFrame,
    path_column: str,
    admit_types: Mapping[str, str],
    extension: str = EXTENSION,
) -> DataFrame:
    """Add ``feed_group``, ``delivery_date`` and ``admit_type``, derived from each file name."""
    file_name = base_name(col(path_column))
    tagged = files.withColumns(
        {
            "feed_group": feed_group(file_name, extension),
            "delivery_date": delivery_date(file_name),
        }
    )
    return tagged.withColumn("admit_type", admit_type(col("feed_group"), admit_types))


def tag_rows(df: DataFrame, admit_types: Mapping[str, str]) -> DataFrame:
    """Apply `tag_deliveries` to raw rows by ``source_file``, parsing each distinct file name only once."""
    files = tag_deliveries(
        df.groupBy("source_file").count(), "source_file", admit_types
    )
    tagged = join_lookup(df, files, "source_file", row_counts="count")
    return tagged.select(*df.columns, "feed_group", "delivery_date", "admit_type")


def extracts(
    files: DataFrame, admit_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Filter to extract files and tag them with `tag_deliveries`."""
    return tag_deliveries(
        files.filter(is_extract_file(col("file_path"))), "file_path", admit_types or {}
    )


def with_row_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``row_count``, the number of non-blank lines in each file, or 0 if the file has no header."""
    line_counts = _filter_data_lines(lines).groupBy("file_id").count()
    row_count = zeroifnull(when(col("header_line").isNotNull(), col("count")))
    return (
        files.join(line_counts, "file_id", "left")
        .withColumn("row_count", row_count)
        .drop("count")
    )


def build_file_manifest(files: DataFrame, admit_types: Mapping[str, str]) -> DataFrame:
    """List the extract files, numbered in path order. Only file paths are sorted, not file contents."""
    ordinal = row_number().over(Window.orderBy("file_path"))
    return extracts(files, admit_types).select(
        ordinal.alias("ordinal"),
        "file_path",
        "delivery_date",
        "feed_group",
        "admit_type",
    )


def readiness_status(
    file_count: Column, fresh_file_count: Column, has_rows: Column
) -> Column:
    """Return the first reason the daily run must not start, or ``ok`` if all checks pass."""
    return (
        when(file_count == 0, "no_files")
        .when(fresh_file_count == 0, "stale")
        .when(~has_rows, NO_ROWS)
    ).otherwise(GATE_OPEN)


def check_feed_readiness(
    files: DataFrame, lines: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the files and rows received by the end of each day, and whether the daily job could have run."""
    if last_day < first_day:
        raise ValueError(f"{last_day} is before {first_day}")
    received_date = col("received_at").cast("date")
    # A file adds to the running totals on its received date, and counts as fresh on its delivery date.
    delta_rows = stack(
        lit(2),
        *(
            greatest(received_date, lit(first_day)),
            lit(1),
            lit(False),
            col("row_count"),
        ),
        *(
            col("delivery_date"),
            lit(0),
            received_date <= col("delivery_date"),
            lit(0).cast("bigint"),
        ),
    )
    deltas = with_row_counts(extracts(files), lines).select(
        delta_rows.alias("as_of", "files", "fresh", "row_count")
    )
    date_spine = files.sparkSession.tvf.explode(
        sequence(lit(first_day), lit(last_day))
    ).toDF("as_of")
    daily_totals = (
        deltas.filter(col("as_of").between(first_day, last_day))
        .unionByName(date_spine, allowMissingColumns=True)
        .fillna(0)
        .groupBy("as_of")
        .agg(
            F.sum("files").alias("files"),
            count_if("fresh").alias("fresh"),
            F.sum("row_count").alias("rows"),
        )
    )
    # The unpartitioned window is safe because there is only one row per requested day.
    cumulative_window = Window.orderBy("as_of")
    return daily_totals.select(
        "as_of",
        F.sum("files").over(cumulative_window).alias("files"),
        col("fresh").alias("fresh_files"),
        F.sum("rows").over(cumulative_window).alias("row_count"),
    ).withColumn(
        "status",
        readiness_status(col("files"), col("fresh_files"), col("row_count") > 0),
    )


def compute_feed_freshness(
    files: DataFrame,
    lines: DataFrame,
    feeds: DataFrame,
    as_of: date,
    lookback_days: int = 14,
) -> DataFrame:
    """Compute volume, last delivery and missed days in the lookback period for each configured or observed feed."""
    age_days = datediff(lit(as_of), "delivery_date")
    delivery_stats = (
        with_row_counts(extracts(files), lines)
        .groupBy("feed_group")
        .agg(
            count("*").alias("files"),
            F.sum("row_count").alias("row_count"),
            F.max(when(age_days >= 0, col("delivery_date"))).alias("last_delivery"),
            size(
                collect_set(when(age_days.between(0, lookback_days - 1), age_days))
            ).alias("delivered_days"),
        )
    )
    return (
        feeds.join(delivery_stats, "feed_group", "full")
        .fillna(0)
        .withColumn("missed_days", lookback_days - col("delivered_days"))
        .withColumn("is_fresh", col("last_delivery").eqNullSafe(as_of))
        .drop("delivered_days")
    )


def profile_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the position and non-null count, per extract, of every column name found in any header."""
    headers = _filter_extracts_with_header(files).withColumn(
        "names", parse_header(col("header_line"))
    )
    all_column_names = (
        headers.select(explode("names").alias("name")).agg(collect_set("name")).scalar()
    )
    file_columns = headers.select(
        "file_id", "file_path", "names", explode(all_column_names).alias("column_name")
    )

    fields = _filter_data_lines(lines).select(
        "file_id", posexplode(split_fields(col("line_text"))).alias("place", "field")
    )
    non_null_counts = (
        fields.groupBy("file_id", (col("place") + 1).alias("position"))
        .agg(count("*").alias("rows"), count(field_value(col("field"))).alias("filled"))
        .groupBy("file_id")
        .agg(
            F.max("rows").alias("row_count"),
            map_from_entries(collect_list(struct("position", "filled"))).alias(
                "filled"
            ),
        )
    )
    position = nullifzero(array_position("names", col("column_name"))).cast("int")
    return file_columns.join(non_null_counts, "file_id", "left").select(
        col("file_path").alias("source_file"),
        "column_name",
        position.alias("position"),
        zeroifnull("row_count").alias("row_count"),
        zeroifnull(try_element_at("filled", position)).alias("filled_rows"),
    )


def find_malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find lines whose header lacks a required column or whose field count differs from the header's."""
    layouts = _filter_extracts_with_header(files).select(
        "file_id",
        col("file_path").alias("source_file"),
        size(_lower_case_header()).alias("expected_fields"),
        (
            size(array_except(lit(list(REQUIRED_COLUMNS)), _lower_case_header())) > 0
        ).alias("incomplete"),
    )
    field_counts = with_columns_once(
        _filter_data_lines(lines),
        {"found_fields": size(split_fields(col("line_text")))},
    )
    reason = (
        when(col("incomplete"), "missing_column")
        .when(col("found_fields") < col("expected_fields"), "too_few_fields")
        .when(col("found_fields") > col("expected_fields"), "too_many_fields")
    )
    return (
        join_lookup(field_counts, layouts, "file_id")
        .select(
            "line_id",
            "source_file",
            reason.alias("reason"),
            "expected_fields",
            "found_fields",
            "line_text",
        )
        .filter(col("reason").isNotNull())
    )


def parse_lines(
    files: DataFrame, lines: DataFrame, admit_types: Mapping[str, str]
) -> DataFrame:
    """Parse each line into a raw row using its own file's header, preserving ``line_id``."""
    column_indices = [
        array_position(_lower_case_header(), name).cast("int") - 1
        for name in EXTRACT_COLUMNS
    ]
    layouts = _filter_extracts_with_header(files, admit_types).select(
        "file_id",
        col("file_path").alias("source_file"),
        "admit_type",
        array(*column_indices).alias("places"),
    )
    split_lines = join_lookup(_filter_data_lines(lines), layouts, "file_id").withColumn(
        "fields", split_fields(col("line_text"))
    )
    parsed_columns = extract_columns(col("fields"), col("places"), EXTRACT_COLUMNS)
    return split_lines.select("line_id", "source_file", "admit_type", *parsed_columns)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_non_blank(col("line_text")))


def _filter_extracts_with_header(
    files: DataFrame, admit_types: Mapping[str, str] | None = None
) -> DataFrame:
    return extracts(files, admit_types).filter(col("header_line").isNotNull())


def _lower_case_header() -> Column:
    return parse_header(lower("header_line"))

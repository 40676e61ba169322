"""Incrementally load daily model output reports into a single typed table of historical forecasts.

::

    <table>/000001/rows         rows from the reports loaded by this import
    <table>/000001/reports      every report read, and whether it was loaded or quarantined
    <table>/000001/quarantine   invalid lines from the quarantined reports

A single rename commits all three, so an interrupted import never leaves a report partially loaded or loads it twice.
A report is a single CSV file or a directory of part files, each with a header. All new reports are parsed in one scan.
Reports are identified by name only: a republished report is not reloaded unless its name has changed.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    lit,
    regexp_extract,
    rtrim,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from arrivalcast.operators.runs import BY_RUN
from arrivalcast.storage.backstage import StagingArea
from arrivalcast.storage.files import FileSystem, escape_glob
from arrivalcast.storage.reports import CSV_OPTIONS, MODEL_OUTPUT, ReportStore
from arrivalcast.storage.scratch import write_table
from arrivalcast.storage.tables import create_local_dataframe

log = logging.getLogger(__name__)

KNOWN = "known"
LOADED = "loaded"
QUARANTINED = "quarantined"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_REPORT_NAME_PATTERN = rf"model_output_({_DATE_PATTERN})_to_{_DATE_PATTERN}\.csv"
_ACTIONS_SCHEMA = "report string, run_date date, action string"
_TABLE_SCHEMAS = {
    "rows": f"run_date date, {MODEL_OUTPUT.schema}",
    "reports": f"import_no int, {_ACTIONS_SCHEMA}",
    "quarantine": "import_no int, report string, part string, reason string, line_text string",
}


class ForecastArchive:
    """Table of historical forecasts at ``path``. Concurrent imports are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)
        self._backstage = StagingArea(spark, path)

    def import_folder(self, folder: str) -> DataFrame:
        """Load the model output reports directly under ``folder``. Files with other names are ignored.

        Returns:
            One row per report, with its ``report`` name, the ``run_date`` parsed from that name, and an ``action``:
            ``known`` if an earlier import loaded it (it is not opened); ``quarantined`` if it has any validation error
            (none of its rows are loaded and the next import retries it); otherwise ``loaded``.
        """
        return self._import(
            {
                entry.name: entry.path
                for entry in FileSystem(self._spark, folder).children(folder)
            }
        )

    def import_published(self, store: ReportStore) -> DataFrame:
        """Load the current and archived reports of the daily job. See `import_folder`."""
        return self._import({report.name: report.path for report in store.reports()})

    def read(self) -> DataFrame:
        """Return the loaded rows, with ``run_date`` and the model output columns. Call again after each import."""
        return self._stored("rows")

    def hours(self) -> DataFrame:
        """Return the rows of `read` with each forecast's ``last_date``, for the staffing and evaluation operators.

        For each hospital, a report starts on the day after the last date its run had data for.
        """
        df = self.read()
        return df.join(
            df.groupBy(*BY_RUN).agg(date_sub(F.min("date"), 1).alias("last_date")),
            list(BY_RUN),
        )

    def history(self) -> DataFrame:
        """Return the import log: ``import_no``, ``report``, ``run_date`` and ``action`` for each report read."""
        return self._stored("reports")

    def quarantine(self) -> DataFrame:
        """Return the validation errors from the latest attempt for each report that is still quarantined.

        Each row has the ``report``, the file name as ``part``, a ``reason`` and, for line-level errors, ``line_text``.
        The reasons are ``field_count``, ``bad_number``, ``bad_date``, ``missing_header`` and ``repeated_header``.
        """
        latest_attempts = (
            self.history().groupBy("report").agg(F.max("import_no").alias("import_no"))
        )
        return self._stored("quarantine").join(
            latest_attempts, ["import_no", "report"], "left_semi"
        )

    def _import(self, paths: Mapping[str, str]) -> DataFrame:
        run_dates = {
            name: run_date for name in paths if (run_date := _parse_run_date(name))
        }
        # Safe to collect: one name per report, like the directory listing.
        loaded = (
            self.history().filter(col("action") == LOADED).select("report").collect()
        )
        actions = {name: KNOWN for (name,) in loaded}
        if pending_paths := {
            name: paths[name] for name in run_dates if name not in actions
        }:
            try:
                actions |= self._load(pending_paths)
            finally:
                self._backstage.sweep()
        return create_local_dataframe(
            self._spark,
            [(name, day, actions[name]) for name, day in run_dates.items()],
            _ACTIONS_SCHEMA,
        )

    def _load(self, paths: Mapping[str, str]) -> dict[str, str]:
        """Commit the reports at ``paths`` as one import and return the action taken for each."""
        spark = self._spark
        import_no = max(self._imports(), default=0) + 1
        staging = self._backstage.stage()
        # Materialize once so validation and loading see the same data, even if a file is edited during the import.
        lines = write_table(
            _parse_report_lines(spark, list(paths.values())),
            f"{self._backstage.stage()}/lines",
        )
        errors = _find_validation_errors(lines, list(paths)).select(
            lit(import_no).alias("import_no"), "*"
        )
        error_counts = dict(
            write_table(errors, f"{staging}/quarantine")
            .groupBy("report")
            .count()
            .collect()
        )
        for name, count in sorted(error_counts.items()):
            log.warning("%s was not loaded; faults found: %d", name, count)

        actions = {
            name: QUARANTINED if name in error_counts else LOADED for name in paths
        }
        outcomes = [
            (import_no, name, _parse_run_date(name), action)
            for name, action in actions.items()
        ]
        reports = write_table(
            create_local_dataframe(spark, outcomes, _TABLE_SCHEMAS["reports"]).coalesce(
                1
            ),
            f"{staging}/reports",
        )
        valid_rows = lines.filter(~col("is_header")).join(
            reports.filter(col("action") == LOADED), "report"
        )
        valid_rows.select("run_date", *MODEL_OUTPUT.columns).write.parquet(
            f"{staging}/rows"
        )
        self._files.move(staging, f"{self._path}/{import_no:06}")
        return actions

    def _imports(self) -> list[int]:
        return [
            int(entry.name)
            for entry in self._files.children(self._path)
            if re.fullmatch("[0-9]+", entry.name)
        ]

    def _stored(self, table: str) -> DataFrame:
        if not self._imports():
            return create_local_dataframe(self._spark, [], _TABLE_SCHEMAS[table])
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            f"{escape_glob(self._path)}/[0-9]*/{table}"
        )


def _parse_run_date(name: str) -> date | None:
    """Parse the run date from a model output report name. Return None if the name is not valid."""
    match = re.fullmatch(_REPORT_NAME_PATTERN, name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def _parse_report_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse every report line into typed columns. Invalid lines also get a ``reason`` and their ``line_text``."""
    fields = StructType.fromDDL(MODEL_OUTPUT.schema).fields
    raw_schema = ", ".join(f"{field.name} string" for field in fields)
    reader = spark.read.schema(f"{raw_schema}, miscounted string").options(
        **CSV_OPTIONS, ignoreMissingFiles=False
    )
    reader = reader.options(
        header=False, multiLine=True, columnNameOfCorruptRecord="miscounted"
    )
    lines = reader.csv(list(map(escape_glob, paths)))
    # Strip the trailing carriage return from files edited on Windows (CRLF line endings).
    lines = lines.withColumn(fields[-1].name, rtrim(fields[-1].name, lit("\r")))

    values = {field.name: _try_cast_field(field) for field in fields}
    is_header = reduce(
        and_,
        (col(name).eqNullSafe(name) for name in values),
        col("miscounted").isNull(),
    )
    has_invalid_number = reduce(
        or_, (value.isNull() for name, value in values.items() if name != "date")
    )
    reason = (
        when(is_header, None)
        .when(col("miscounted").isNotNull(), "field_count")
        .when(has_invalid_number, "bad_number")
        .when(values["date"].isNull(), "bad_date")
    )
    csv_options = {name: str(value) for name, value in CSV_OPTIONS.items()}
    line_text = coalesce(
        rtrim("miscounted", lit("\r\n")), to_csv(struct(*values), csv_options)
    )
    return lines.withColumn("reason", reason).select(
        regexp_extract(
            "_metadata.file_path", rf"/({_REPORT_NAME_PATTERN})(/[^/]+)?\z", 1
        ).alias("report"),
        col("_metadata.file_name").alias("part"),
        is_header.alias("is_header"),
        "reason",
        when(col("reason").isNotNull(), line_text).alias("line_text"),
        *(value.alias(name) for name, value in values.items()),
    )


def _try_cast_field(field: StructField) -> Column:
    """Cast a raw field to its type, giving null if it is invalid. String fields are always valid, even when empty."""
    text = col(field.name)
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, StringType):
        return coalesce(text, lit(""))
    if isinstance(field.dataType, DoubleType):
        return when(F.abs(value) < float("inf"), value)
    if isinstance(field.dataType, DateType):
        # Require an exact round trip, because the cast accepts a bare year and ignores text after the date.
        return when(value.cast("string") == text, value)
    return value


def _find_validation_errors(lines: DataFrame, report_names: Sequence[str]) -> DataFrame:
    """Find invalid lines, files without exactly one header, and empty reports."""
    line_errors = lines.filter(col("reason").isNotNull()).select(
        "report", "part", "reason", "line_text"
    )
    header_counts = lines.groupBy("report", "part").agg(
        count_if("is_header").alias("headers")
    )
    expected_reports = create_local_dataframe(
        lines.sparkSession, [(name,) for name in report_names], "report string"
    )
    reason = when(col("headers") > 1, "repeated_header").otherwise("missing_header")
    file_errors = expected_reports.join(header_counts, "report", "left").filter(
        ~col("headers").eqNullSafe(1)
    )
    return line_errors.unionByName(
        file_errors.select("report", "part", reason.alias("reason")),
        allowMissingColumns=True,
    )

"""The individual steps of the daily job, in execution order, for tracing an unexpected value back to its source."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from arrivalcast.functions import calendar, timestamps
from arrivalcast.models import fitting, scoring
from arrivalcast.operators import cleaning, counts, deliveries, horizon, panel, staffing
from arrivalcast.operators.runs import BY_RUN
from arrivalcast.plans.forecast import forecast_sites
from arrivalcast.plans.reports import ReportSet
from arrivalcast.queries.inputs import (
    AS_OF,
    MAIN_HOSPITAL,
    load_daily_counts,
    load_inbound_tables,
    load_stored_forecasts,
)
from arrivalcast.schemas import LOCATION, REGISTRATION_TIME
from arrivalcast.settings import DEFAULT_POLICY, HistoryWindow
from arrivalcast.sources.warehouse import Warehouse
from arrivalcast.storage import reports
from arrivalcast.storage.scratch import materialize, create_scratch_folder

_STORED_HOUR = (*BY_RUN, "date", "hour")


def manifest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract files and their row counts, sorted by path."""
    files, lines = load_inbound_tables(spark, data_dir)
    manifest = deliveries.with_row_counts(deliveries.extracts(files), lines)
    return manifest.select("file_path", "delivery_date", "row_count").orderBy(
        "file_path"
    )


def manifest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration source file with the delivery date parsed from its name."""
    return _source_files(spark, data_dir).select(
        "source_file", "delivery_date", "row_count"
    )


def feed_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and rows per feed group, which is parsed from the source file name."""
    per_feed = _source_files(spark, data_dir).groupBy("feed_group")
    return per_feed.agg(
        count("*").alias("files"), F.sum("row_count").alias("row_count")
    )


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all extracts by column name, keeping each row's source ``line_id``."""
    return deliveries.parse_lines(
        *load_inbound_tables(spark, data_dir), Warehouse(spark, data_dir).admit_types()
    )


def parse_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each registration time into a date and a time of day."""
    time = timestamps.time_of_day(col(REGISTRATION_TIME))
    return _load_parsed_registrations(spark, data_dir).select(
        "encounter_id", REGISTRATION_TIME, "date", time.alias("time")
    )


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month and day of year from each registration date."""
    dates = _load_parsed_registrations(spark, data_dir).select("encounter_id", "date")
    return dates.withColumns(calendar.calendar_fields(col("date")))


def hour_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hour index (1-24) from each registration time."""
    times = (
        Warehouse(spark, data_dir)
        .table("registrations")
        .select("encounter_id", REGISTRATION_TIME)
    )
    return times.withColumn("hour", timestamps.hour_index(col(REGISTRATION_TIME)))


def clock_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each registration to the shift on duty at its clock time."""
    return hour_index(spark, data_dir).withColumn(
        "shift", calendar.shift_for_clock_hour(col("hour") - 1)
    )


def index_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each registration to its reporting shift, which starts an hour before the clock shift."""
    shift = calendar.shift_for_hour(col("hour"), DEFAULT_POLICY.shift_starts)
    return hour_index(spark, data_dir).withColumn("shift", shift)


def classify_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registration's location to a hospital, or to null if none matches."""
    return _load_parsed_registrations(spark, data_dir).select(
        "encounter_id", LOCATION, "hospital"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop registrations with a null hospital or time. Unparseable times are kept."""
    return cleaning.drop_incomplete(_load_parsed_registrations(spark, data_dir)).select(
        "encounter_id", "hospital", REGISTRATION_TIME
    )


def history_window(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Filter registrations to the history window, including those with no hospital."""
    in_window = cleaning.filter_to_history_window(
        _load_parsed_registrations(spark, data_dir), HistoryWindow(as_of)
    )
    return in_window.select("encounter_id", "hospital", "date")


def select_sites(
    spark: SparkSession, data_dir: str, hospitals: Sequence[str] = (MAIN_HOSPITAL,)
) -> DataFrame:
    """Return the model input for the given hospitals."""
    return counts.select_sites(Warehouse(spark, data_dir).arrivals(), hospitals)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per hospital, date and hour, before any day offset is added."""
    return counts.hourly_counts(Warehouse(spark, data_dir).arrivals())


def active_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for all 24 hours of each day that has arrivals."""
    grid = counts.explode_hourly_counts(
        counts.filter_active_days(load_daily_counts(spark, data_dir))
    )
    return grid.select("hospital", "date", "hour", "n")


def horizon_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the 365 days of each hospital's forecast horizon."""
    spans = horizon.compute_date_spans(load_daily_counts(spark, data_dir))
    return horizon.explode_horizon_days(spans).select("hospital", "date", "diffdate")


def forecast_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast date across all hospitals."""
    return horizon.forecast_end(
        horizon.compute_date_spans(load_daily_counts(spark, data_dir))
    )


def score_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean and standard deviation for each future hour with the volume model."""
    grid = _future_hours(fitting.fit_volume(load_daily_counts(spark, data_dir)))
    return scoring.score_volume(grid).select(
        "hospital", "date", "hour", "pred_mean", "pred_sd"
    )


def score_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival probability for each future hour with the occupancy model."""
    grid = _future_hours(fitting.fit_occupancy(load_daily_counts(spark, data_dir)))
    return scoring.score_occupancy(grid).select("hospital", "date", "hour", "probs_log")


def union_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the observed counts and forecasts of all hospitals into one table."""
    return forecast_sites(Warehouse(spark, data_dir).arrivals()).timeline()


def complete_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the hourly counts, including dates before a hospital's ``start_date``."""
    dense = panel.zero_fill_hours(materialize(load_daily_counts(spark, data_dir)))
    return dense.select("hospital", "hour", "date", "n", "start_date")


def trim_before_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled hourly counts on or after each hospital's ``start_date``."""
    return panel.trim_before_start(complete_observed(spark, data_dir))


def forecast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored forecast hour with its run, hospital and calendar date."""
    return (
        load_stored_forecasts(spark, data_dir)
        .hours()
        .select(*_STORED_HOUR, "last_date", "pred_mean")
    )


def future_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecast hours that were in the future at forecast time."""
    return staffing.filter_future_hours(forecast_dates(spark, data_dir))


def normal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10%-90% prediction interval for each stored forecast hour."""
    return staffing.with_bands(load_stored_forecasts(spark, data_dir).hours()).select(
        *_STORED_HOUR, "q_lower", "q_upper"
    )


def hurdle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each stored forecast hour's mean and prediction interval by the arrival probability."""
    with_intervals = staffing.with_bands(load_stored_forecasts(spark, data_dir).hours())
    return with_intervals.select(*_STORED_HOUR, "mixed_n", "upper_mixed", "lower_mixed")


def shift_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored shift's pooled mean, standard deviation and interval, before conversion to headcount."""
    shifts = load_stored_forecasts(spark, data_dir).shifts()
    lower, upper = staffing.shift_bounds()
    bounds = lower.alias("shift_lower_boundary"), upper.alias("shift_upper_boundary")
    return shifts.select(
        *BY_RUN,
        "date",
        "shift",
        "shift_estimate",
        sqrt("variance").alias("shift_sd"),
        *bounds
    )


def model_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model output of every stored run, before it is sorted and written."""
    return staffing.model_output(load_stored_forecasts(spark, data_dir).hours(), BY_RUN)


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the model output by run, hospital, date and hour."""
    return staffing.sort_for_report(model_output(spark, data_dir), BY_RUN)


def write_hourly(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Publish and read back the hourly staffing report for the hospitals in ``arrivals``."""
    return _publish(spark, data_dir, as_of, reports.HOURLY)


def write_shift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Publish and read back the shift staffing report for the hospitals in ``arrivals``."""
    return _publish(spark, data_dir, as_of, reports.SHIFT)


def write_model_output(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and read back the model output for the hospitals in ``arrivals``."""
    return _publish(spark, data_dir, as_of, reports.MODEL_OUTPUT)


def write_observed(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and read back the observed counts for the hospitals in ``arrivals``."""
    return _publish(spark, data_dir, as_of, reports.OBSERVED)


def _source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    registrations = Warehouse(spark, data_dir).table("registrations")
    files = registrations.groupBy("source_file").agg(count("*").alias("row_count"))
    return deliveries.tag_deliveries(files, "source_file", {})


def _load_parsed_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return cleaning.parse_registrations(
        warehouse.table("registrations"), warehouse.sites()
    )


def _future_hours(models: DataFrame) -> DataFrame:
    return horizon.explode_hours(horizon.explode_horizon_days(fitting.fitted(models)))


def _publish(
    spark: SparkSession, data_dir: str, as_of: date, kind: reports.ReportKind
) -> DataFrame:
    window = HistoryWindow(as_of)
    events = cleaning.filter_to_history_window(
        Warehouse(spark, data_dir).arrivals(), window
    )
    return ReportSet(events, window).publish_alone(
        kind, reports.ReportStore(spark, create_scratch_folder(spark, "reports"))
    )

"""Queries that clean raw registrations and audit the cleaning results."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arrivalcast.functions import timestamps
from arrivalcast.operators import audits, deliveries, locations
from arrivalcast.plans.incremental import HourlyCountTable
from arrivalcast.plans.quarantine import validate_and_split_registrations
from arrivalcast.queries.inputs import AS_OF, load_clean_events
from arrivalcast.schemas import LOCATION, REGISTRATION_TIME
from arrivalcast.settings import HistoryWindow
from arrivalcast.sources.warehouse import Warehouse
from arrivalcast.storage.scratch import create_scratch_folder


def tag_admit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each registration with the feed, delivery date and admission type of its source file."""
    warehouse = Warehouse(spark, data_dir)
    registrations = warehouse.table("registrations").select(
        "encounter_id", "source_file"
    )
    return deliveries.tag_rows(registrations, warehouse.admit_types())


def clean_registrations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return valid registrations with their hospital, date, hour, clock shift and calendar fields."""
    return load_clean_events(spark, data_dir, as_of).select(
        *("encounter_id", "source_file", "hospital", "date", "time"),
        *("year", "month", "shift", "yearmonth", "days", "hour"),
    )


def registration_rejects(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write valid registrations, quarantine the rest, and return the quarantined rows with rejection reasons."""
    warehouse = Warehouse(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'quarantine')}/registrations"
    result = validate_and_split_registrations(
        warehouse.table("registrations"), warehouse.sites(), HistoryWindow(as_of), path
    )
    return result.quarantined.select(
        "encounter_id", "source_file", REGISTRATION_TIME, LOCATION, "reason"
    )


def serial_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert registration times exported as spreadsheet serial dates to wall-clock timestamps."""
    raw_time = col(REGISTRATION_TIME)
    serial_df = (
        Warehouse(spark, data_dir)
        .table("registrations")
        .filter(timestamps.is_serial_date(raw_time))
    )
    return serial_df.select(
        "encounter_id",
        raw_time.alias("serial"),
        timestamps.serial_to_timestamp(raw_time).alias("registered_at"),
    )


def overlapping_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations delivered more than once, which the daily job double-counts."""
    return audits.find_duplicate_registrations(
        Warehouse(spark, data_dir).table("registrations")
    )


def classify_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location name to its hospital, identifying unmatched and ambiguous names."""
    warehouse = Warehouse(spark, data_dir)
    return locations.classify_locations(
        warehouse.table("registrations"), warehouse.sites()
    )


def site_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching rows per site rule and flag rules that are unused or shadowed by an earlier rule."""
    warehouse = Warehouse(spark, data_dir)
    return locations.audit_site_rules(
        warehouse.table("registrations"), warehouse.ranked_sites()
    )


def approx_unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unmatched location names to prioritize fixes to the site list."""
    warehouse = Warehouse(spark, data_dir)
    return locations.find_frequent_unmatched_locations(
        warehouse.table("registrations"), warehouse.sites()
    )


def site_coverage(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the first and last date with valid data for each hospital."""
    return audits.site_coverage(
        load_clean_events(spark, data_dir, as_of), HistoryWindow(as_of)
    )


def delivery_lag(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each hospital's delivery lag distribution, which indicates the completeness of recent data."""
    return audits.compute_delivery_lag(load_clean_events(spark, data_dir, as_of))


def monthly_shift_volumes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count registrations by hospital, month, admission type and clock shift.

    Also count the rows that the reports assign to a different shift.
    """
    admit_types = Warehouse(spark, data_dir).admit_types()
    return audits.compute_monthly_shift_volumes(
        load_clean_events(spark, data_dir, as_of), admit_types
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate distinct patient and encounter counts for each hospital, per month and overall."""
    return audits.estimate_distinct_patients(load_clean_events(spark, data_dir, as_of))


def observed_restatements(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days_ago: int = 14
) -> DataFrame:
    """Find hourly counts reported ``days_ago`` days ago that late-arriving data has since changed."""
    return audits.find_restatements(
        load_clean_events(spark, data_dir, as_of), as_of - timedelta(days=days_ago)
    )


def incremental_count_merge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 5
) -> DataFrame:
    """Bulk load hourly counts, merge each daily batch from the last ``days`` days, and return the table.

    The last batch is replayed to simulate a restart, so the merge must be idempotent.
    """
    warehouse = Warehouse(spark, data_dir)
    count_table = HourlyCountTable(
        spark, f"{create_scratch_folder(spark, 'counts')}/table", warehouse.sites()
    )
    registrations = warehouse.table("registrations")
    received_date = col("received_at").cast("date")
    cutoff_date = as_of - timedelta(days=days)
    # Collects only one row per delivery date.
    incremental_dates = sorted(
        registrations.filter(received_date > cutoff_date)
        .select(received_date)
        .distinct()
        .collect()
    )
    batches = [
        (cutoff_date, received_date <= cutoff_date),
        *((day, received_date == day) for (day,) in incremental_dates),
    ]
    for day, batch_filter in [*batches, batches[-1]]:
        count_table.merge(str(day), registrations.filter(batch_filter))
    return count_table.read(HistoryWindow(as_of))

"""Queries that replay a full table through a streaming job in micro-batches, restarting the job partway."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.queries.inputs import AS_OF, load_stored_forecasts
from arrivalcast.settings import HistoryWindow
from arrivalcast.sources.warehouse import Warehouse
from arrivalcast.storage.scratch import create_scratch_folder
from arrivalcast.streaming.counts import HourlyCounts, SurgeAlerts
from arrivalcast.streaming.encounters import DistinctEncounters
from arrivalcast.streaming.ingest import ExtractIngest
from arrivalcast.streaming.profile import HourProfile
from arrivalcast.streaming.runner import replay

_REGISTRATION = ("encounter_id", "patient_registration_time", "loc_name", "received_at")


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Ingest extract lines into the raw and clean tables, and return the row counts per source file."""
    warehouse = Warehouse(spark, data_dir)
    load_files = partial(warehouse.table, "inbound_files")
    folder = create_scratch_folder(spark, "ingest")
    job = ExtractIngest(
        spark,
        folder,
        load_files,
        warehouse.sites(),
        warehouse.admit_types(),
        HistoryWindow(as_of),
    )
    replay(warehouse.table("inbound_lines"), job.start)
    return job.summary()


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally update hourly counts from raw registrations, including late-arriving rows."""
    warehouse = Warehouse(spark, data_dir)
    job = HourlyCounts(
        spark,
        create_scratch_folder(spark, "hourly"),
        warehouse.sites(),
        HistoryWindow(as_of),
    )
    replay(warehouse.table("registrations").select(*_REGISTRATION), job.start)
    return job.read()


def stream_distinct_encounters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count daily encounters from raw registrations, deduplicating redelivered rows."""
    warehouse = Warehouse(spark, data_dir)
    job = DistinctEncounters(
        spark,
        create_scratch_folder(spark, "encounters"),
        warehouse.sites(),
        HistoryWindow(as_of),
    )
    replay(warehouse.table("registrations").select(*_REGISTRATION), job.start)
    return job.daily_totals()


def stream_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the occupancy, mean and standard deviation of arrivals per hospital and hour of day."""
    job = HourProfile(spark, create_scratch_folder(spark, "profile"))
    replay(Warehouse(spark, data_dir).arrivals(), job.start)
    return job.read()


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each hour whose running count exceeds the upper bound of the latest forecast as of that date."""
    job = SurgeAlerts(
        spark,
        create_scratch_folder(spark, "alerts"),
        load_stored_forecasts(spark, data_dir).hours(),
    )
    replay(Warehouse(spark, data_dir).arrivals(), job.start)
    return job.read()

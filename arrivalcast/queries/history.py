"""Queries on historical arrivals as a panel of hourly counts."""

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.models import statistics
from arrivalcast.operators import counts, horizon, panel
from arrivalcast.queries.inputs import load_daily_counts
from arrivalcast.sources.warehouse import Warehouse
from arrivalcast.storage.scratch import materialize


def observed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per hospital, date and hour. These counts are the models' training data."""
    return panel.observed_counts(load_daily_counts(spark, data_dir))


def day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival with its day offset from its hospital's first date."""
    indexed_df = counts.day_index(
        Warehouse(spark, data_dir).arrivals().drop("admit_type")
    )
    return indexed_df.withColumnsRenamed(
        {"date": "arrival_date", "hour": "arrival_hour"}
    )


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total volume and peak hour for each hospital and day with arrivals."""
    return panel.active_days(load_daily_counts(spark, data_dir))


def occupancy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all 24 hours of each active day as occupied or empty."""
    return panel.occupancy_labels(load_daily_counts(spark, data_dir))


def occupancy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with at least one arrival for each hospital and hour of day."""
    return panel.count_occupied_days(load_daily_counts(spark, data_dir))


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each hospital's 8,760-hour forecast grid, starting after its last observed day."""
    return horizon.forecast_grid(load_daily_counts(spark, data_dir))


def site_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's observed date range and forecast end date, plus the latest end date overall."""
    return horizon.build_site_calendar(load_daily_counts(spark, data_dir))


def observed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled hourly counts, starting from each hospital's first date."""
    return panel.observed_panel(materialize(load_daily_counts(spark, data_dir)))


def weekly_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per hospital and week, including weeks with no arrivals."""
    return panel.aggregate_observed_by_week(
        materialize(load_daily_counts(spark, data_dir))
    )


def fit_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each hospital has enough valid data to fit a model, and the reason if not."""
    return statistics.fit_readiness(load_daily_counts(spark, data_dir))


def silent_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive days without arrivals, which the occupancy model silently excludes."""
    return panel.find_activity_gaps(load_daily_counts(spark, data_dir))


def approx_hourly_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute empirical p10, p50 and p90 hourly volumes per shift to check the normal prediction interval."""
    return panel.compute_hourly_quantiles(load_daily_counts(spark, data_dir))

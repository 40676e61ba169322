"""Input loaders and defaults shared by the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.operators.cleaning import clean_registrations
from arrivalcast.operators.counts import daily_counts
from arrivalcast.operators.runs import StoredForecasts
from arrivalcast.settings import HistoryWindow
from arrivalcast.sources.warehouse import Warehouse

# Default as-of date for queries.
AS_OF = date(2018, 3, 5)
# Default hospital for single-site queries.
MAIN_HOSPITAL = "Aldermarsk Central"


def load_clean_events(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return clean_registrations(
        warehouse.table("registrations"), warehouse.sites(), HistoryWindow(as_of)
    )


def load_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts(Warehouse(spark, data_dir).arrivals())


def load_inbound_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return warehouse.table("inbound_files"), warehouse.table("inbound_lines")


def load_stored_forecasts(spark: SparkSession, data_dir: str) -> StoredForecasts:
    warehouse = Warehouse(spark, data_dir)
    return StoredForecasts(
        warehouse.table("forecast_runs"), warehouse.table("forecast_hours")
    )

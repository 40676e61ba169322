"""Schemas and readers for the Parquet tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Configuration: the hospitals in order of priority, and the admission type of each feed.
    "sites": "site_rank bigint, site_name string",
    "feeds": "feed_group string, admit_type string",
    # The inbound folder as tables: one row per file, and one per line after the header.
    "inbound_files": "file_id bigint, file_path string, header_line string, received_at timestamp_ntz",
    "inbound_lines": "line_id bigint, file_id bigint, line_text string",
    # Extract rows parsed into columns but not cleaned.
    "registrations": (
        "encounter_id bigint, patient_id bigint, patient_registration_time string, loc_name string, "
        "patient_class string, desk_note string, source_file string, received_at timestamp_ntz"
    ),
    # Model input, one row per arrival.
    "arrivals": "hospital string, arrival_date date, arrival_hour int, admit_type string",
    # Forecast history: one row per run and hospital, and the corresponding hourly values.
    "forecast_runs": "forecast_id bigint, run_date date, hospital string, start_date date, last_date date",
    "forecast_hours": (
        "forecast_id bigint, diffdate int, forecast_hour int, pred_mean double, pred_sd double, probs_log double"
    ),
}


class Warehouse:
    """Reader for a folder containing ``<table>.parquet`` for each table in `SCHEMAS`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def arrivals(self) -> DataFrame:
        """Read arrivals with the column names the operators expect: ``hospital``, ``date`` and ``hour``."""
        return self.table("arrivals").withColumnsRenamed(
            {"arrival_date": "date", "arrival_hour": "hour"}
        )

    def ranked_sites(self) -> dict[int, str]:
        """Return site names keyed by rank, in priority order."""
        return dict(sorted(self.table("sites").collect()))

    def sites(self) -> list[str]:
        return list(self.ranked_sites().values())

    def admit_types(self) -> dict[str, str]:
        """Return a mapping from feed group to admission type."""
        return dict(sorted(self.table("feeds").collect()))

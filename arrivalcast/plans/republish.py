"""Publish reports from stored forecasts without refitting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arrivalcast.operators import staffing
from arrivalcast.operators.runs import BY_RUN
from arrivalcast.settings import DEFAULT_POLICY, StaffingPolicy
from arrivalcast.storage.reports import (
    MODEL_OUTPUT,
    ReportKind,
    ReportStore,
    read_csv,
    write_csv,
)
from arrivalcast.storage.scratch import create_scratch_folder

# The subset of model output columns that is stored; the other columns are derived from these.
STORED_OUTPUT = ReportKind(
    MODEL_OUTPUT.pattern,
    "hospital string, date date, hour int, pred_mean double, pred_sd double, probs_log double",
    "pred_mean",
)


def export_model_output(
    hours: DataFrame, path: str, policy: StaffingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Write every run's model output, in report order, to ``path/run_date=<date>``, and read it back."""
    output = staffing.model_output(hours, BY_RUN, policy)
    write_csv(staffing.sort_for_report(output, BY_RUN), path, partition_by=["run_date"])
    return read_csv(hours.sparkSession, path, output.schema).select(
        "run_date", *output.drop("run_date").columns
    )


class RunPublisher:
    """Publishes stored runs one at a time. Data is partitioned by run date first, so each reads only one partition."""

    def __init__(self, hours: DataFrame, store: ReportStore):
        spark = hours.sparkSession
        self._store = store
        path = f"{create_scratch_folder(spark, 'runs')}/hours"
        future_hours = staffing.filter_future_hours(hours).select(
            "run_date", *STORED_OUTPUT.columns
        )
        future_hours.write.partitionBy("run_date").parquet(path)
        self._hours = spark.read.schema(future_hours.schema).parquet(path)
        # Safe to collect: one row per run, and at most one run per day.
        self._ends = dict(self._hours.groupBy("run_date").agg(F.max("date")).collect())

    @property
    def run_dates(self) -> list[date]:
        """The dates of runs with rows to publish, oldest first."""
        return sorted(self._ends)

    def publish(self, run_date: date) -> None:
        df = self._hours.filter(col("run_date") == run_date).select(
            *STORED_OUTPUT.columns
        )
        self._store.publish(
            run_date, {STORED_OUTPUT.name(run_date, self._ends[run_date]): df}
        )

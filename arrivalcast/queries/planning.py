"""Queries on stored forecasts: staffing requirements, publishing and evaluation."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from arrivalcast.operators import evaluation, runs, staffing
from arrivalcast.operators.runs import BY_RUN
from arrivalcast.plans.incremental import CurrentForecastTable
from arrivalcast.plans.republish import STORED_OUTPUT, RunPublisher, export_model_output
from arrivalcast.queries.inputs import AS_OF, load_daily_counts, load_stored_forecasts
from arrivalcast.storage.reports import ReportStore, summarize_reports
from arrivalcast.storage.scratch import create_scratch_folder

SCENARIO_RATES = (24, 28, 32, 36, 40)


def staffing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast encounters and required staff for each hour of every stored run."""
    return _move_run_date_first(
        staffing.build_hourly_report(
            load_stored_forecasts(spark, data_dir).hours(), BY_RUN
        )
    )


def staffing_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast encounters and required staff, with prediction intervals, per shift of every stored run."""
    return _move_run_date_first(
        staffing.build_shift_report(
            load_stored_forecasts(spark, data_dir).shifts(), BY_RUN
        )
    )


def staffing_clock_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute staffing for shifts starting at 07:00, 15:00 and 23:00, without splitting night shifts at midnight."""
    shifts = staffing.build_shift_report(
        load_stored_forecasts(spark, data_dir).worked_shifts(), (*BY_RUN, "hours")
    )
    return shifts.select(
        *(*BY_RUN, col("date").alias("shift_date"), "shift", col("hours").cast("int")),
        *("shift_estimate", *staffing.STAFF_COLUMNS),
    )


def weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hourly estimates and bounds per run, hospital and week."""
    return staffing.build_weekly_report(staffing_by_hour(spark, data_dir), BY_RUN)


def staffing_rate_scenarios(
    spark: SparkSession, data_dir: str, rates: Sequence[int] = SCENARIO_RATES
) -> DataFrame:
    """Compute each forecast's person-shifts at different encounters-per-person rates, rounding headcount up."""
    return staffing.compute_rate_scenarios(
        load_stored_forecasts(spark, data_dir).shifts(), rates, BY_RUN
    )


def occupancy_adjusted_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each shift's staffing is overestimated by ignoring the probability of zero-arrival hours."""
    return staffing.compute_occupancy_adjusted_staffing(
        load_stored_forecasts(spark, data_dir).shifts(), BY_RUN
    )


def network_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide staffing per shift, comparing the pooled interval with summed per-hospital intervals."""
    return staffing.compute_network_staffing(
        load_stored_forecasts(spark, data_dir).shifts(), ["run_date"]
    )


def peak_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest shifts in each hospital's latest forecast."""
    return runs.peak_shifts(load_stored_forecasts(spark, data_dir).shifts())


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each hospital's forecast between consecutive runs, for overlapping hours."""
    return runs.compute_revisions(load_stored_forecasts(spark, data_dir).hours())


def staffing_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned staffing for each past shift with the staffing required by actual arrivals."""
    return evaluation.evaluate_staffing_shortfall(
        load_stored_forecasts(spark, data_dir).shifts(),
        load_daily_counts(spark, data_dir),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored forecasts' bias, error and prediction interval coverage by hospital and lead week."""
    return evaluation.evaluate_forecast_accuracy(
        load_stored_forecasts(spark, data_dir).hours(),
        load_daily_counts(spark, data_dir),
    )


def occupancy_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored arrival probabilities with the observed share of occupied hours."""
    return evaluation.evaluate_occupancy_calibration(
        load_stored_forecasts(spark, data_dir).hours(),
        load_daily_counts(spark, data_dir),
    )


def model_output_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's model output and prediction intervals as sorted CSV, then read it back."""
    path = f"{create_scratch_folder(spark, 'export')}/model_output"
    return export_model_output(load_stored_forecasts(spark, data_dir).hours(), path)


def output_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored runs in order, republish the earliest and latest, and summarize each stored report."""
    store = ReportStore(spark, f"{create_scratch_folder(spark, 'history')}/reports")
    publisher = RunPublisher(load_stored_forecasts(spark, data_dir).hours(), store)
    run_dates = publisher.run_dates
    for run_date in [*run_dates, *run_dates[:1], *run_dates[-1:]]:
        publisher.publish(run_date)
    return (
        summarize_reports(store, [STORED_OUTPUT])
        .groupBy(col("as_of").alias("run_date"), "report", "place")
        .agg(
            count("*").alias("hospitals"),
            F.sum("row_count").alias("row_count"),
            F.sum("total").alias("total_mean"),
        )
    )


def current_forecast_upsert(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 7
) -> DataFrame:
    """Bulk load older runs, upsert each run from the last ``days`` days, and return the table.

    The earliest run is replayed at the end and must not overwrite any rows.
    """
    forecasts = load_stored_forecasts(spark, data_dir)
    hourly_df = forecasts.hours()
    run_date = col("run_date")
    run_dates = sorted(
        row[0] for row in forecasts.runs.select(run_date).distinct().collect()
    )
    cutoff_date = as_of - timedelta(days=days)

    table = CurrentForecastTable(
        spark, f"{create_scratch_folder(spark, 'current')}/table"
    )
    table.offer(hourly_df.filter(run_date < cutoff_date))
    for day in [*(day for day in run_dates if day >= cutoff_date), *run_dates[:1]]:
        table.offer(hourly_df.filter(run_date == day))
    return table.read()


def _move_run_date_first(report: DataFrame) -> DataFrame:
    return report.select("run_date", *report.drop("run_date").columns)

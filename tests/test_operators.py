"""Operator tests covering hand-computed cases and code paths that only large inputs trigger."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, spark_partition_id, when

from arrivalcast.operators import audits, counts, horizon, panel, staffing
from arrivalcast.operators.cleaning import clean_registrations
from arrivalcast.operators.partitioning import join_lookup
from arrivalcast.plans.quarantine import validate_and_split_registrations
from arrivalcast.queries import steps
from arrivalcast.settings import HistoryWindow, StaffingPolicy
from tests.support import assert_same_rows, collect_rows

SITES = ["North", "North Annex", "Lake View"]
WINDOW = HistoryWindow(date(2019, 3, 5))


@pytest.fixture(scope="module")
def registrations(spark):
    # Synthetic test data.
    rows = [
        ("03/01/2019 00:00:00", "North Main"),
        ("03/01/2019 06:59:59", "North Main"),
        ("03/01/2019 06:10:00", "North Annex Clinic"),
        ("03/02/2019 07:00:00", "Lake View ER"),
        ("03/02/2019 14:59:59", "Lake View ER"),
        ("03/04/2019 22:00:00", "North Main"),
        ("03/04/2019 23:00:00", "North Main"),
        ("02/28/2019", "North Main"),
        ("03/05/2019 01:00:00", "North Main"),
        ("12/31/2016 12:00:00", "North Main"),
        ("03/02/2019 09:00:00", "north main"),
        (None, "North Main"),
        ("13/45/2019 09:00:00", "North Main"),
    ]
    return spark.createDataFrame(
        rows, "Patient_Registration_Time string, LOC_NAME string"
    )


@pytest.fixture(scope="module")
def days(registrations):
    return counts.daily_counts(clean_registrations(registrations, SITES, WINDOW))


def test_day_index_starts_at_first_date_even_if_hour_is_missing(days):
    north_rows = [
        ("North", 1, 1, 1),
        ("North", 1, 7, 2),
        ("North", 4, 23, 1),
        ("North", 4, 24, 1),
    ]
    lake_rows = [("Lake View", 0, 8, 1), ("Lake View", 0, 15, 1)]
    assert_same_rows(
        panel.observed_counts(days).select("hospital", "diffdate", "hour", "n"),
        north_rows + lake_rows,
    )


def test_horizon_starts_after_last_observed_date_per_hospital(days):
    assert_same_rows(
        horizon.build_site_calendar(days).drop("forecast_end"),
        [
            ("North", date(2019, 2, 28), date(2019, 3, 4), date(2020, 3, 3)),
            ("Lake View", date(2019, 3, 2), date(2019, 3, 2), date(2020, 3, 1)),
        ],
    )


def test_zero_fill_uses_only_observed_dates_and_hours(days):
    assert panel.zero_fill_hours(days).count() == 2 * 3 * 6
    assert panel.observed_panel(days).agg(count("*"), F.sum("n")).first() == (30, 7)
    assert panel.occupancy_labels(days).agg(count("*"), F.sum("occupied")).first() == (
        72,
        6,
    )


def test_validation_accepts_or_quarantines_every_row(registrations, tmp_path):
    accepted, quarantined = validate_and_split_registrations(
        registrations, SITES, WINDOW, str(tmp_path / "triage")
    )
    reasons = sorted(row.reason for row in quarantined.collect())
    assert reasons == [
        "bad_date",
        "bad_hour",
        "before_history",
        "no_site",
        "no_time",
        "too_recent",
    ]
    combined_df = accepted.select(*registrations.columns).union(
        quarantined.select(*registrations.columns)
    )
    assert_same_rows(combined_df, collect_rows(registrations))


@pytest.mark.parametrize(
    ("values", "mixed", "hourly_staff", "shift_staff"),
    [
        (
            (4.0, 1.0, 0.5),
            (2.0, 1.359224, 2.640776),
            (1.0, 0.6796, 1.3204),
            (1.0, 0.8867, 1.1133),
        ),
        (
            (0.5, 1.0, 0.25),
            (0.125, 0.0, 0.445388),
            (0.125, 0.0, 0.4454),
            (0.125, 0.0117, 0.2383),
        ),
        (
            (-2.0, 1.0, 0.5),
            (-1.0, 0.0, -0.359224),
            (0.0, 0.0, 0.0),
            (-0.5, -0.6133, -0.3867),
        ),
    ],
)
def test_hours_are_clamped_but_shifts_are_not(
    spark, values, mixed, hourly_staff, shift_staff
):
    schema = "hospital string, date date, hour int, pred_mean double, pred_sd double, probs_log double"
    hours = spark.createDataFrame(
        [("North", date(2019, 3, 5), hour, *values) for hour in range(7, 15)], schema
    )
    shifts = staffing.aggregate_shifts(hours)
    assert_same_rows(
        staffing.with_bands(hours).select("mixed_n", "lower_mixed", "upper_mixed"),
        [mixed] * 8,
        1e-6,
    )
    assert_same_rows(
        staffing.build_hourly_report(hours).select(*staffing.STAFF_COLUMNS),
        [hourly_staff] * 8,
    )
    assert_same_rows(
        staffing.build_shift_report(shifts).select(*staffing.STAFF_COLUMNS),
        [shift_staff],
    )
    assert (
        staffing.build_shift_report(shifts, policy=StaffingPolicy(rate=16))
        .first()
        .staff_needed_mean
        == 2 * shift_staff[0]
    )


@pytest.mark.parametrize("row_counts", [None, "count"])
def test_non_broadcast_lookup_join_preserves_rows_and_distributes_hot_key(
    spark, row_counts
):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 50 != 1, col("id") % 400)
    skewed_df = spark.range(0, 6_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(300).select(
        col("id").alias("key"), F.hex("id").alias("value")
    )
    input_lookup_df = (
        lookup_df.join(skewed_df.groupBy("key").count(), "key")
        if row_counts
        else lookup_df
    )
    joined_df = join_lookup(
        skewed_df, input_lookup_df, "key", row_counts, max_bytes=1_000
    )
    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key")))
    key_partitions = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.key == 7}) == 8


def test_high_cardinality_sketches_stay_accurate_and_ignore_duplicates(spark):
    events = spark.range(200_000).select(
        lit("North").alias("hospital"),
        date_add(lit(date(2018, 1, 1)), (col("id") % 59).cast("int")).alias("date"),
        (col("id") % 70_000).alias("patient_id"),
        col("id").alias("encounter_id"),
    )
    estimates = audits.estimate_distinct_patients(events).drop("row_count")
    overall = estimates.filter(col("period") == "all").first()
    assert (overall.patients, overall.encounters) == pytest.approx(
        (70_000, 200_000), rel=0.03
    )
    assert_same_rows(
        audits.estimate_distinct_patients(events.union(events).repartition(3)).drop(
            "row_count"
        ),
        collect_rows(estimates),
    )


def test_manifest_and_report_are_sorted(spark, awkward_dir):
    paths = [
        row.file_path for row in steps.manifest_order(spark, awkward_dir).collect()
    ]
    hours = collect_rows(
        steps.report_order(spark, awkward_dir).select(
            "run_date", "hospital", "date", "hour"
        )
    )
    assert paths == sorted(paths) != [] and hours == sorted(hours) != []

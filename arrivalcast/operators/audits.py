"""Data quality audits of registrations: completeness, timeliness and duplicates.

``events`` is the output of `arrivalcast.operators.cleaning.clean_registrations`.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from arrivalcast.functions.calendar import shift_for_hour, year_month
from arrivalcast.functions.filenames import admit_type, base_name, feed_group
from arrivalcast.operators.partitioning import join_lookup
from arrivalcast.schemas import LOCATION, REGISTRATION_TIME
from arrivalcast.settings import DEFAULT_POLICY, HistoryWindow, StaffingPolicy

# 2**14 hashes per sketch: exact up to that many values, and a standard error of 0.8% beyond.
_SKETCH_SIZE_LOG2 = 14


def site_coverage(events: DataFrame, window: HistoryWindow) -> DataFrame:
    """Return each hospital's date range, row count, distinct date count and lag behind the end of ``window``."""
    return (
        events.groupBy("hospital", "date")
        .count()
        .groupBy("hospital")
        .agg(
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
            F.sum("count").alias("row_count"),
            count("*").alias("days_with_rows"),
        )
        .withColumn("days_behind", datediff(lit(window.last_day), "max_date"))
    )


def compute_delivery_lag(events: DataFrame) -> DataFrame:
    """Compute each hospital's distribution of the lag in days between a visit and the delivery of its record."""
    lag_days = datediff(col("received_at").cast("date"), "date")
    lag_counts = events.groupBy("hospital", lag_days.alias("lag_days")).agg(
        count("*").alias("row_count")
    )
    hospital_window = Window.partitionBy("hospital")
    cumulative_rows = F.sum("row_count").over(hospital_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "cumulative_share", cumulative_rows / F.sum("row_count").over(hospital_window)
    )


def compute_monthly_shift_volumes(
    events: DataFrame,
    admit_types: Mapping[str, str],
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count all rows, and those reported under another shift, by hospital, month, admission type and clock shift."""
    is_reassigned = col("shift") != shift_for_hour(col("hour"), policy.shift_starts)
    # Pre-aggregate by file so that file names are parsed per group rather than per row.
    counts_by_file = (
        events.filter(col("hour").isNotNull())
        .groupBy(
            "hospital",
            trunc("date", "month").alias("month_start"),
            "shift",
            "source_file",
        )
        .agg(count("*").alias("rows"), count_if(is_reassigned).alias("moved"))
    )
    admission = coalesce(
        admit_type(feed_group(base_name(col("source_file"))), admit_types),
        lit("unknown"),
    )
    return (
        counts_by_file.withColumns(
            {"yearmonth": year_month(col("month_start")), "admit_type": admission}
        )
        .groupBy("hospital", "yearmonth", "admit_type", "shift")
        .agg(F.sum("rows").alias("row_count"), F.sum("moved").alias("moved_rows"))
    )


def find_restatements(events: DataFrame, earlier_as_of: date) -> DataFrame:
    """Find the hourly counts that late-arriving data has changed since the ``earlier_as_of`` run."""
    hourly_counts = (
        events.filter(col("hour").isNotNull() & (col("date") < earlier_as_of))
        .groupBy("hospital", "date", "hour")
        .agg(
            count_if(col("received_at").cast("date") <= earlier_as_of).alias(
                "n_before"
            ),
            count("*").alias("n_now"),
            F.max("received_at").alias("last_received"),
        )
    )
    change_type = when(col("n_before") == 0, "added").otherwise("raised")
    return hourly_counts.filter(col("n_before") != col("n_now")).select(
        "hospital",
        "date",
        "hour",
        "n_before",
        "n_now",
        change_type.alias("change"),
        "last_received",
    )


def find_duplicate_registrations(registrations: DataFrame) -> DataFrame:
    """Find raw registrations delivered more than once with the same encounter ID, time and location.

    Duplicates are rare, so duplicate IDs are found first using only the ID column. Only the matching rows go
    through the wide shuffles required by the distinct counts.
    """
    duplicate_ids = (
        registrations.groupBy("encounter_id").count().filter(col("count") > 1)
    )
    return (
        join_lookup(registrations, duplicate_ids, "encounter_id", row_counts="count")
        .groupBy("encounter_id", REGISTRATION_TIME, LOCATION)
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("files"),
            count_distinct("patient_class").alias("classes"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(col("copies") > 1)
    )


def estimate_distinct_patients(events: DataFrame) -> DataFrame:
    """Estimate distinct patients and encounters per hospital, by month and overall (period ``all``).

    Only fixed-size theta sketches are shuffled, and the overall estimate is the union of the monthly sketches.
    A sketch retains the smallest hashes seen, so row order and duplicates do not affect the estimates.
    """
    id_columns = {"patients": "patient_id", "encounters": "encounter_id"}
    monthly = events.groupBy(
        "hospital", trunc("date", "month").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        *(
            theta_sketch_agg(column, _SKETCH_SIZE_LOG2).alias(name)
            for name, column in id_columns.items()
        ),
    )
    periods = monthly.withColumn(
        "period", explode(array(year_month(col("month_start")), lit("all")))
    )
    return periods.groupBy("hospital", "period").agg(
        F.sum("row_count").alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_SIZE_LOG2)).alias(name)
            for name in id_columns
        ),
    )

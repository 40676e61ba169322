"""Views of the observed history. ``day_counts`` is the output of `arrivalcast.operators.counts.daily_counts`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    when,
    zeroifnull,
)

from arrivalcast.functions.calendar import day_offsets, shift_for_hour, year_and_week
from arrivalcast.operators.counts import (
    cells,
    explode_hourly_counts,
    filter_active_days,
)
from arrivalcast.operators.horizon import compute_date_spans
from arrivalcast.operators.partitioning import spread
from arrivalcast.settings import BY_HOSPITAL, DEFAULT_POLICY, HOURS, StaffingPolicy
from arrivalcast.storage.scratch import materialize

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def index_active_days(
    day_counts: DataFrame, series_keys: Sequence[str] = BY_HOSPITAL
) -> DataFrame:
    """Return active days with their offset from the series' first date, which need not be an active day."""
    with_start_date = day_counts.withColumn(
        "start_date", F.min("date").over(Window.partitionBy(*series_keys))
    )
    return filter_active_days(with_start_date).withColumns(
        day_offsets(col("date"), col("start_date"))
    )


def observed_counts(
    day_counts: DataFrame, series_keys: Sequence[str] = BY_HOSPITAL
) -> DataFrame:
    """Return hourly counts with their day offsets, omitting hours with no arrivals."""
    return cells(index_active_days(day_counts, series_keys)).select(
        *series_keys, "date", "hour", "n", "diffdate", "getx"
    )


def active_days(day_counts: DataFrame) -> DataFrame:
    """Return each active day's occupied hour count, volume and peak hour. Ties resolve to the earliest hour."""
    return index_active_days(day_counts).select(
        "hospital",
        "date",
        "diffdate",
        bit_count("occupied_bits").alias("occupied_hours"),
        "total_n",
        array_position("hourly", array_max("hourly")).cast("int").alias("peak_hour"),
    )


def occupancy_labels(day_counts: DataFrame) -> DataFrame:
    """Label every hour of each active day 1 if it had an arrival and 0 otherwise. Inactive days are omitted."""
    occupied = (col("n") > 0).cast("int")
    return explode_hourly_counts(index_active_days(day_counts)).select(
        "hospital", "date", "diffdate", "hour", occupied.alias("occupied")
    )


def count_occupied_days(day_counts: DataFrame) -> DataFrame:
    """For each hospital and hour of day, count the active days with an arrival in that hour."""
    return (
        explode_hourly_counts(filter_active_days(day_counts))
        .groupBy("hospital", "hour")
        .agg(
            count_if(col("n") > 0).alias("occupied_days"),
            count("*").alias("active_days"),
        )
        .withColumn("occupied_share", col("occupied_days") / col("active_days"))
    )


def zero_fill_days(day_counts: DataFrame) -> DataFrame:
    """Zero-fill daily counts so every hospital with cells has a row for each date on which any hospital is active.

    The dates are collected into one array, bounded by the date range, and exploded locally for each hospital.
    ``day_counts`` is read three times, so materialise it first.
    """
    active = filter_active_days(day_counts).select(
        "hospital", "date", "hourly", "total_n"
    )
    active_dates = active.agg(collect_set("date")).scalar()
    hospitals = spread(
        compute_date_spans(day_counts).filter(col("last_cell_date").isNotNull()),
        BY_HOSPITAL,
    )
    grid = hospitals.select(
        "hospital", "start_date", explode(active_dates).alias("date")
    )
    zeros = array_repeat(lit(0).cast("bigint"), len(HOURS))
    return grid.join(active.hint("merge"), ["hospital", "date"], "left").withColumns(
        {"hourly": coalesce("hourly", zeros), "total_n": zeroifnull("total_n")}
    )


def zero_fill_hours(day_counts: DataFrame) -> DataFrame:
    """Explode `zero_fill_days` into hourly rows, excluding hours of day with no arrivals at any hospital."""
    observed_hours_mask = day_counts.agg(bit_or("occupied_bits")).scalar()
    return explode_hourly_counts(zero_fill_days(day_counts)).filter(
        bit_get(observed_hours_mask, "hour") == 1
    )


def trim_before_start(panel: DataFrame) -> DataFrame:
    """Drop the dates before a hospital opened. Dates after it closed are kept."""
    return panel.filter(col("date") >= col("start_date"))


def observed_panel(day_counts: DataFrame) -> DataFrame:
    """Build the dense table of hourly counts that is published as the observed report."""
    return trim_before_start(zero_fill_hours(day_counts)).select(
        "hospital", "hour", "date", "n"
    )


def aggregate_observed_by_week(day_counts: DataFrame) -> DataFrame:
    """Aggregate the observed panel by hospital and week, including weeks with no arrivals."""
    return (
        trim_before_start(zero_fill_days(day_counts))
        .groupBy("hospital", *year_and_week(col("date")))
        .agg(count("*").cast("int").alias("days"), F.sum("total_n").alias("total_n"))
    )


def find_activity_gaps(day_counts: DataFrame) -> DataFrame:
    """Find runs of inactive days between each hospital's first active day and the last active day overall."""
    next_date = lead("date").over(Window.partitionBy("hospital").orderBy("date"))
    with_next_date = filter_active_days(day_counts).select(
        "hospital", "date", next_date.alias("following")
    )
    is_open_ended = col("following").isNull()
    gaps = materialize(
        with_next_date.filter(is_open_ended | (datediff("following", "date") > 1))
    )
    gap_end = coalesce(date_sub("following", 1), gaps.agg(F.max("date")).scalar())
    return gaps.select(
        "hospital",
        date_add("date", 1).alias("first_date"),
        gap_end.alias("last_date"),
        datediff(gap_end, "date").alias("days"),
        is_open_ended.alias("is_open"),
    ).filter(col("days") > 0)


def compute_hourly_quantiles(
    day_counts: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute p10, p50 and p90 of non-zero hourly counts per hospital and shift, and per shift (null hospital).

    Counts have low cardinality, so a histogram is smaller and faster than a quantile sketch, and it is exact.
    """
    shift_cells = cells(day_counts).withColumn(
        "shift", shift_for_hour(col("hour"), policy.shift_starts)
    )
    histogram = shift_cells.groupingSets(
        [["hospital", "shift", "n"], ["shift", "n"]], "hospital", "shift", "n"
    ).count()
    shift_window = Window.partitionBy("hospital", "shift")
    cumulative_share = F.sum("count").over(shift_window.orderBy("n")) / F.sum(
        "count"
    ).over(shift_window)
    quantiles = (
        F.min(when(col("share") >= q, col("n"))).alias(name)
        for name, q in _QUANTILES.items()
    )
    cdf = histogram.withColumn("share", cumulative_share)
    return cdf.groupBy("hospital", "shift").agg(
        F.sum("count").alias("cells"), *quantiles
    )

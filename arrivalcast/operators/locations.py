"""Audit the site matching rules. Rows are pre-aggregated by location, so each location is matched only once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    get,
    lit,
    size,
    struct,
    when,
)

from arrivalcast.functions.sites import first_matching_site, matching_site_indices
from arrivalcast.operators.partitioning import with_columns_once
from arrivalcast.schemas import LOCATION


def classify_locations(registrations: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Return each distinct location with its hospital, number of matching sites and row count."""
    return _count_by_location(registrations).select(
        LOCATION,
        first_matching_site(col(LOCATION), sites).alias("hospital"),
        size(matching_site_indices(col(LOCATION), sites)).alias("matches"),
        "row_count",
    )


def audit_site_rules(
    registrations: DataFrame, ranked_sites: Mapping[int, str]
) -> DataFrame:
    """Return each site's matched and assigned row counts, and the higher-priority site that shadows it most."""
    ranks = sorted(ranked_sites)
    sites = [ranked_sites[rank] for rank in ranks]
    site_names = lit(sites).cast("array<string>")
    match_counts = (
        _count_by_location(registrations)
        .withColumn("places", matching_site_indices(col(LOCATION), sites))
        .select(
            explode_outer("places").alias("place"),
            get("places", 0).alias("winner"),
            "row_count",
        )
        .groupBy("place", "winner")
        .agg(F.sum("row_count").alias("rows"))
    )
    is_first_match = col("place") == col("winner")
    site_stats = match_counts.groupBy("place").agg(
        F.sum("rows").alias("matched_rows"),
        F.sum(when(is_first_match, col("rows"))).alias("won_rows"),
        F.min(when(~is_first_match, struct(-col("rows"), "winner")))["winner"].alias(
            "rival"
        ),
    )
    configured_sites = registrations.sparkSession.tvf.posexplode(
        lit(ranks).cast("array<bigint>")
    )
    status = when(col("matched_rows") == 0, "unused").when(
        col("won_rows") == 0, "shadowed"
    )
    return (
        configured_sites.toDF("place", "site_rank")
        .join(site_stats, "place", "left")
        .fillna(0, ["matched_rows", "won_rows"])
        .select(
            "site_rank",
            get(site_names, "place").alias("site_name"),
            "matched_rows",
            "won_rows",
            get(site_names, "rival").alias("lost_to"),
            status.otherwise("active").alias("status"),
        )
    )


def find_frequent_unmatched_locations(
    registrations: DataFrame, sites: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find locations that match no site and account for at least ``min_share`` of all unmatched rows.

    The counts are exact. A sketch would save nothing here, because the total and the frequent locations both come
    from one shuffle of partial counts, and matching distinct locations is far cheaper than matching every row.
    """
    locations = with_columns_once(
        _count_by_location(registrations),
        {"hospital": first_matching_site(col(LOCATION), sites)},
    )
    unmatched = locations.filter(col("hospital").isNull())
    unmatched_total = unmatched.agg(F.sum("row_count")).scalar()
    return unmatched.select(
        LOCATION,
        col("row_count").alias("estimated_rows"),
        unmatched_total.alias("unmatched_total"),
    ).filter(col("estimated_rows") / col("unmatched_total") >= min_share)


def _count_by_location(registrations: DataFrame) -> DataFrame:
    with_location = registrations.filter(col(LOCATION).isNotNull())
    return with_location.groupBy(LOCATION).agg(count("*").alias("row_count"))

"""Query plan helpers for repartitioning, handling join skew and avoiding repeated expression evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    desc,
    inline,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from arrivalcast.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 32
_MAX_HOT_KEYS = 10_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into the session's configured number of shuffle partitions.

    Adaptive query execution coalesces partitions by size, which would put all the work in one task when a small
    input is about to be fitted or exploded a thousandfold. An explicit partition count prevents this.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, evaluating expensive expressions once even if later filters use them.

    The optimiser inlines a projected expression into every predicate that references it, so each raw row would be
    parsed three or four times. A generator blocks this predicate pushdown, which halves the cost of cleaning.
    """
    fields = (expr.alias(name) for name, expr in columns.items())
    return df.drop(*columns).select("*", inline(array(struct(*fields))))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    row_counts: str | None = None,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join a large, possibly skewed table to a lookup table with one row per join key.

    The lookup is broadcast if its estimated size is within ``max_bytes``. Otherwise only the rows for the hot
    keys are broadcast, and the remaining keys are rare enough to use a sort-merge join without skew.

    Args:
        row_counts: a column of ``lookup`` with precomputed row counts per key. It is dropped from the result.
    """
    lookup = materialize(lookup)
    string_sizes = (
        zeroifnull(octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, lit(_BYTES_PER_FIELD * len(lookup.columns)))
    total_bytes, max_row_bytes = lookup.agg(
        zeroifnull(F.sum(row_bytes)), F.max(row_bytes)
    ).first()
    lookup_values = lookup.drop(row_counts) if row_counts else lookup
    if total_bytes <= max_bytes:
        return df.join(broadcast(lookup_values), join_key)

    key_counts = (
        lookup.withColumnRenamed(row_counts, "count")
        if row_counts
        else df.groupBy(join_key).count()
    )
    top_keys = (
        key_counts.orderBy(desc("count"))
        .limit(min(_MAX_HOT_KEYS, max_bytes // max_row_bytes))
        .select(join_key)
    )
    hot_keys = broadcast(materialize(top_keys))
    hot_key_rows = df.join(
        broadcast(lookup_values.join(hot_keys, join_key, "left_semi")), join_key
    )
    remaining_rows = df.join(hot_keys, join_key, "left_anti").join(
        lookup_values.hint("merge"), join_key
    )
    return hot_key_rows.unionByName(remaining_rows)

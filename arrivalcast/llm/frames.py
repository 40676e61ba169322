"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    zeroifnull,
)

from arrivalcast.operators.partitioning import get_shuffle_partitions
from arrivalcast.storage.files import FileSystem
from arrivalcast.storage.scratch import (
    create_scratch_folder,
    session_settings,
    write_table,
)

STEP_SETTINGS = {
    # Shuffle files are not needed once a table is written. Cleanup limits local disk usage to that of the largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size, since transferring text to Python creates several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def as_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly materialize ``rows`` as a Parquet table in the shared scratch folder, so it survives executor loss."""
    return _materialize(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/table"
    )


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `as_table` whose tables are deleted when the context exits."""
    folder = f"{create_scratch_folder(spark, purpose)}/working"
    fs = FileSystem(spark, folder)
    fs.make_own_folder(folder)
    try:
        yield lambda rows: _materialize(rows, f"{folder}/{uuid4().hex}")
    finally:
        fs.remove_own(folder)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def quoted_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def select_one_row_per_key(
    rows: DataFrame, key_expr: Column, keys_df: DataFrame
) -> DataFrame:
    """For each key in the single-column ``keys_df``, select one row of ``rows`` whose ``key_expr`` matches.

    Rows are deduplicated map-side, and the join reuses that shuffle. This requires casting ``key_expr`` to the key
    column's exact type: otherwise the join would cast a struct that differs only in nullability and shuffle again.
    """
    key = unique_column_name(rows, "row")
    deduplicated_df = rows.withColumn(
        key, key_expr.cast(keys_df.schema[0].dataType)
    ).dropDuplicates([key])
    return deduplicated_df.join(keys_df.toDF(key), key).drop(key)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    salt: Column,
    how: str,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting skewed keys. ``key`` must be fixed-width and unique in the lookup table.

    A key with more rows than the average partition is split into enough salt buckets to fit that size. There are fewer
    of these hot keys than partitions, and only they are broadcast.

    Args:
        count_col: the column of ``lookup_df`` holding the row count per key. It is dropped from the result.
        salt: a number that varies between rows with the same key and is deterministic for each row.
    """
    total_rows = lookup_df.agg(zeroifnull(F.sum(count_col))).first()[0]
    num_buckets_col = unique_column_name(rows, "shares")
    bucket_col = unique_column_name(rows, "part")
    bucket_counts_df = lookup_df.withColumn(
        num_buckets_col,
        ceil(
            col(count_col)
            / (1 + total_rows // get_shuffle_partitions(rows.sparkSession))
        ),
    )
    hot_keys_df = broadcast(
        bucket_counts_df.filter(col(num_buckets_col) > 1).select(key, num_buckets_col)
    )
    salted_df = (
        rows.join(hot_keys_df, key, "left")
        .withColumn(bucket_col, zeroifnull(pmod(salt, num_buckets_col)))
        .drop(num_buckets_col)
    )
    replicated_df = bucket_counts_df.withColumn(
        bucket_col, explode(sequence(lit(0), col(num_buckets_col) - 1))
    ).drop(num_buckets_col, count_col)
    return salted_df.join(replicated_df, [key, bucket_col], how).drop(bucket_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` per group. The ``group_by`` keys must be non-null.

    A plain window would send each group to a single task. Instead, rows are range-partitioned evenly, each partition
    is summed independently, and only one subtotal per partition and group is carried forward as an offset.
    """
    partitioned_df = as_table(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    partition_cols = [*group_by, "_range"]
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = partitioned_df.groupBy(*partition_cols).agg(
        F.sum(value).alias("_total")
    )
    offsets_df = totals_df.select(
        *partition_cols,
        zeroifnull(F.sum("_total").over(preceding_ranges)).alias("_carried"),
    )
    prefix_sum = col("_carried") + zeroifnull(F.sum(value).over(preceding_rows))
    return (
        partitioned_df.join(offsets_df, partition_cols)
        .withColumn(output_col, prefix_sum)
        .drop("_range", "_carried")
    )


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, STEP_SETTINGS):
        return write_table(rows, path)

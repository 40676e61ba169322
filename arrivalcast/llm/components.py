"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from arrivalcast.llm.frames import as_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Each iteration makes every node's smallest neighbour its parent, applies one step
    of pointer jumping, and reattaches the other edges to their endpoints' parents (Liu and Tarjan, 2019). The edge
    count never grows, and long paths shrink geometrically.
    """
    edges_df = _canonicalize_edges(
        pairs_df.toDF("a", "b"), col("a"), col("b"), lit(True)
    )
    while not edges_df.filter("changed").isEmpty():
        # Materialize the aggregate before joining so AQE can split the skewed partition of a large component's root.
        parents_df = as_table(
            edges_df.groupBy("node").agg(F.min("root").alias("hook")), "hooks"
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "beyond"), "root", "left"
        )
        is_parent_edge = col("root") == col("hook")
        src = when(is_parent_edge, col("node")).otherwise(col("hook"))
        edges_df = _canonicalize_edges(
            joined_df,
            src,
            coalesce("beyond", "root"),
            ~is_parent_edge | col("beyond").isNotNull(),
        )
    return edges_df.select("node", "root")


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    grouped_edges = df.filter(src != dst).groupBy(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return as_table(grouped_edges.agg(bool_or(changed).alias("changed")), "edges")

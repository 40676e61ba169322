"""An exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical sets into equivalence classes, and filter out sets that cannot have a match (`shingles`).
2. Partition the remaining sets into blocks of bounded size (the ``page`` column), co-locating similar sets.
3. Apply prefix filtering: two blocks are a candidate pair if their sets' prefixes (rarest shingles) overlap.
   The prefixes of matching sets always do.
4. For each pair, index one block in a count-vector R-tree, probe it with the other, and verify the hits (`rtree`).

Each set belongs to one block, so each pair is compared once, and a large near-duplicate group is spread over many tasks.
Aggregates are materialized before being joined back to their rows; otherwise adaptive query execution (AQE) cannot
split a skewed key.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from arrivalcast.llm.components import connected_components
from arrivalcast.llm.frames import as_table, select_one_row_per_key
from arrivalcast.llm.rtree import find_similar_sets
from arrivalcast.llm.shingles import (
    ShingleSets,
    SimilarityConfig,
    max_unshared_shingles,
    row_key,
    shingle_sets,
)
from arrivalcast.operators.partitioning import spread

SETS_PER_BLOCK = 512

# Larger sets occupy multiple slots in a block, so that blocks are also bounded in bytes.
_SHINGLES_PER_PLACE = 512
# For a family with at least this many blocks, it is cheaper to connect it before comparing all its block pairs.
_LARGE_GROUP_BLOCKS = 4

_Links = Iterator[tuple[int, np.ndarray, np.ndarray]]


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = SETS_PER_BLOCK,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates. Cost is linear in the size of a large group.

    A text without words has an empty set and matches nothing. Every row is treated as a document: duplicate rows match
    each other, and rows that share an id match only if their texts do. Null ids sort last.

    Args:
        count_links: add ``n_links``, the number of other rows that each row matches directly. Matching pairs are never
            materialized, but all must be verified, so the cost becomes quadratic in the size of a group.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component,
        including the row's own).
    """
    sets = shingle_sets(docs, similarity)
    columns = [
        col("size").alias("n_shingles"),
        coalesce("first_row", "row")["doc_id"].alias("component_id"),
    ]
    if count_links:
        prefixes = _build_prefix_index(sets.candidates, similarity)
        blocks = _assign_blocks(_assign_families(prefixes), block_size)
        forest = _build_spanning_forest(
            sets.candidates,
            blocks,
            _find_candidate_block_pairs(prefixes, blocks, similarity),
            similarity,
        )
        link_counts = forest.groupBy("set_id").agg(
            F.sum("linked_rows").alias("linked_rows")
        )
        classes = _with_first_row(sets, forest).join(link_counts, "set_id", "left")
        columns.append(
            zeroifnull(col("copies") - 1 + zeroifnull("linked_rows")).alias("n_links")
        )
    else:
        classes = _with_first_row(
            sets, _find_spanning_edges(sets.candidates, similarity, block_size)
        )
    return sets.members.join(classes, "digest", "left").select("row.doc_id", *columns)


def jaccard_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = SETS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct shingle sets, representing each set by its smallest ``doc_id``.

    Empty texts, duplicate rows and null or repeated ids are handled as in `jaccard_components`.

    Returns:
        The pairs as ``doc_id``, ``other_id`` (never the smaller id) and ``jaccard``; and for each input row, its
        ``doc_id`` and ``representative_id``.
    """
    sets = shingle_sets(docs, similarity)
    prefixes = _build_prefix_index(sets.candidates, similarity)
    blocks = _assign_blocks(_assign_families(prefixes), block_size)
    block_pairs = _find_candidate_block_pairs(prefixes, blocks, similarity)
    links = _compare_block_pairs(
        sets.candidates,
        blocks,
        block_pairs,
        similarity,
        _to_pair_table,
        "a long, b long, jaccard double",
    )
    representatives = sets.classes.select("set_id", "row")
    pairs = (
        links.join(representatives.toDF("a", "row_a"), "a")
        .join(representatives.toDF("b", "row_b"), "b")
        .select(
            least("row_a", "row_b")["doc_id"].alias("doc_id"),
            greatest("row_a", "row_b")["doc_id"].alias("other_id"),
            "jaccard",
        )
    )
    members = sets.members.join(
        sets.classes.select("digest", col("row").alias("first_row")), "digest", "left"
    )
    return pairs, members.select(
        "row.doc_id", coalesce("first_row", "row")["doc_id"].alias("representative_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_components` component, preserving all columns.

    Ties are broken by the smaller text hash. Texts without words are only deduplicated on identical id and text.
    """
    sets = shingle_sets(docs, similarity)
    classes = _with_root(
        sets, _find_spanning_edges(sets.candidates, similarity, block_size)
    )
    representatives = classes.groupBy("root").agg(F.min("row").alias("row"))
    empty_docs = sets.members.filter("size = 0").select("row").distinct()
    return select_one_row_per_key(
        docs, row_key(), representatives.select("row").union(empty_docs)
    )


def _find_spanning_edges(
    candidates: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return edges (``set_id``, ``other``) spanning every component. Sets known to be connected are not recompared."""
    prefixes = _build_prefix_index(candidates, similarity)
    blocks = _connect_large_components(candidates, prefixes, similarity, block_size)
    forest = _build_spanning_forest(
        candidates,
        blocks,
        _find_candidate_block_pairs(prefixes, blocks, similarity),
        similarity,
    )
    return forest.select("set_id", "other").union(
        blocks.filter("connected").select("set_id", "family")
    )


def _build_prefix_index(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each set's prefix shingles that also occur in another set, along with its blocking key, ``family``.

    Shingles are ordered by log-frequency bucket, then by hash. A prefix is one shingle longer than the number that a
    matching set may lack. The family is the prefix's most common shingle, which near duplicates tend to share.
    """
    postings = candidates.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = as_table(
        postings.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )
    set_window = Window.partitionBy("set_id")
    n_unshared = col("size") - count("*").over(set_window)
    position = n_unshared + row_number().over(set_window.orderBy("level", "shingle"))
    ranked = postings.join(
        frequencies.select("shingle", floor(log(4.0, "count")).alias("level")),
        "shingle",
    )
    prefixes = ranked.withColumn("place", position).filter(
        col("place") <= max_unshared_shingles(similarity) + 1
    )
    family = first("shingle").over(set_window.orderBy(desc("level"), "shingle"))
    return as_table(
        prefixes.select("set_id", "size", "shingle", family.alias("family")), "prefixes"
    )


def _assign_families(prefixes: DataFrame) -> DataFrame:
    """Return each set's family. ``connected`` is false until all its sets are known to be in one component."""
    return prefixes.filter("shingle = family").select(
        "set_id", "size", "family", lit(False).alias("connected")
    )


def _assign_blocks(families: DataFrame, block_size: int) -> DataFrame:
    """Assign each set a block id (``page``), salting each family across the number of blocks it needs (``pages``)."""
    n_slots = F.sum(ceil(col("size") / _SHINGLES_PER_PLACE))
    block_counts = families.groupBy("family", "connected").agg(
        ceil(n_slots / block_size).alias("pages")
    )
    with_counts = families.join(
        as_table(block_counts, "families"), ["family", "connected"]
    )
    block_id = xxhash64("family", "connected", pmod(xxhash64("set_id"), "pages"))
    return as_table(with_counts.withColumn("page", block_id), "pages")


def _find_candidate_block_pairs(
    prefixes: DataFrame, blocks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return block pairs (``page``, ``other_page``) that may contain a match, except within a connected family."""
    group_key = when(col("connected"), col("family")).otherwise(col("page"))
    block_prefixes = prefixes.join(
        blocks.select("set_id", "page", group_key.alias("party")), "set_id"
    )
    postings = block_prefixes.groupBy("shingle", "party", "page").agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    right = postings.toDF(
        "shingle", "other_party", "other_page", "other_least", "other_most"
    )
    left = postings.join(
        right.select("shingle", "other_party").distinct(), "shingle"
    ).filter("party < other_party")
    size_filter = 100 * least("most", "other_most") >= similarity.percent * greatest(
        "least", "other_least"
    )
    cross_pairs = (
        left.join(right, ["shingle", "other_party"])
        .filter(size_filter)
        .select("page", "other_page")
    )
    return as_table(
        cross_pairs.union(
            blocks.filter("not connected").select("page", "page")
        ).distinct(),
        "meetings",
    )


def _connect_large_components(
    candidates: DataFrame,
    prefixes: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Assign blocks, making a connected family of each large component found in a linear number of comparisons."""
    blocks = _assign_blocks(_assign_families(prefixes), block_size)
    large_families = blocks.filter(col("pages") >= _LARGE_GROUP_BLOCKS)
    if large_families.isEmpty():
        return blocks
    postings = (
        prefixes.join(large_families.select("set_id", "page"), "set_id")
        .select("shingle", "page")
        .distinct()
    )
    hub_blocks = large_families.groupBy(col("family").alias("shingle")).agg(
        F.min("page").alias("other_page")
    )
    block_pairs = as_table(
        postings.join(hub_blocks, "shingle").select("page", "other_page").distinct(),
        "meetings",
    )
    roots = connected_components(
        _build_spanning_forest(
            candidates, large_families, block_pairs, similarity
        ).select("set_id", "other")
    )
    large_components = as_table(
        roots.groupBy("root").count().filter(col("count") >= block_size), "crowds"
    )
    members = roots.join(large_components, "root", "left_semi")
    regrouped = blocks.join(
        members.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    family = coalesce("root", "family").alias("family")
    connected = col("root").isNotNull().alias("connected")
    return _assign_blocks(
        regrouped.select("set_id", "size", family, connected), block_size
    )


def _compare_block_pairs(
    candidates: DataFrame,
    blocks: DataFrame,
    block_pairs: DataFrame,
    similarity: SimilarityConfig,
    build_output: Callable[[pa.Table, _Links], pa.Table],
    schema: str,
) -> DataFrame:
    """Group sets by block pair, find their matches, and convert the matches to rows with ``build_output``."""

    def compare_blocks(sets: pa.Table) -> pa.Table:
        tokens = sets["shingles"].combine_chunks().flatten().to_numpy()
        is_indexed = sets["home"].to_numpy() == sets["page"].to_numpy()
        return build_output(
            sets,
            find_similar_sets(tokens, sets["size"].to_numpy(), is_indexed, similarity),
        )

    pair_sides = block_pairs.withColumn(
        "home", explode(array_distinct(array("page", "other_page")))
    )
    block_sets = candidates.join(
        blocks.select("set_id", col("page").alias("home")), "set_id"
    )
    return (
        spread(pair_sides.join(block_sets, "home"), block_pairs.columns)
        .groupBy(*block_pairs.columns)
        .applyInArrow(compare_blocks, schema)
    )


def _build_spanning_forest(
    candidates: DataFrame,
    blocks: DataFrame,
    block_pairs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    schema = "set_id long, other long, linked_rows long"
    return as_table(
        _compare_block_pairs(
            candidates, blocks, block_pairs, similarity, _to_component_table, schema
        ),
        "forest",
    )


def _to_component_table(sets: pa.Table, links: _Links) -> pa.Table:
    """Return each matched set with the smallest set id reachable in this block pair and its matching row count."""
    ids = sets["set_id"].to_numpy()
    row_counts = sets["copies"].to_numpy()
    roots = ids.copy()
    linked_rows = np.zeros(len(ids), np.int64)
    for probe, matches, _ in links:
        linked_rows[probe] += row_counts[matches].sum()
        linked_rows[matches] += row_counts[probe]
        merged_roots = np.unique(np.append(roots[matches], roots[probe]))
        roots[np.isin(roots, merged_roots[1:])] = merged_roots[0]
    return pa.table({"set_id": ids, "other": roots, "linked_rows": linked_rows}).filter(
        linked_rows > 0
    )


def _to_pair_table(sets: pa.Table, links: _Links) -> pa.Table:
    ids = sets["set_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    pairs = [
        np.stack([np.full_like(matches, probe), matches, overlaps])
        for probe, matches, overlaps in links
    ]
    a, b, overlap = np.hstack([np.empty((3, 0), np.int64), *pairs])
    return pa.table(
        {"a": ids[a], "b": ids[b], "jaccard": overlap / (sizes[a] + sizes[b] - overlap)}
    )


def _with_root(sets: ShingleSets, forest: DataFrame) -> DataFrame:
    roots = connected_components(forest.select("set_id", "other")).toDF(
        "set_id", "root"
    )
    return sets.classes.join(roots, "set_id", "left").withColumn(
        "root", coalesce("root", "set_id")
    )


def _with_first_row(sets: ShingleSets, forest: DataFrame) -> DataFrame:
    classes = _with_root(sets, forest)
    representatives = as_table(
        classes.groupBy("root").agg(F.min("row").alias("first_row")), "firsts"
    )
    return classes.join(representatives, "root").select(
        "set_id", "digest", "copies", "first_row"
    )

"""Source mixing to target weights using systematic sampling, implemented with DataFrame operations only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from arrivalcast.llm.frames import (
    as_table,
    quoted_columns,
    select_one_row_per_key,
    with_prefix_sum,
)
from arrivalcast.llm.text import WORD_PATTERN, doc_id, sanitized_text

Weights = Mapping[str | None, float] | Sequence[float]

# Fixed-point scale for expected copy counts, so that sums are exact in any order.
_PARTS = 10**12


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document. ``docs`` must also have a ``source`` column.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is capped at ``max_copies``
    times the source's size, and the excess is redistributed to the other sources by weight. A document's expected copy
    count is its source's target divided by its source's size. These counts are accumulated within each source from a
    random offset, and a document is sampled once for each integer that the running sum crosses. Documents are sorted
    by size, so each source deviates from its target by less than its longest document.

    Every row counts as a document, including duplicates and rows with a null id. Null is treated as a separate source,
    and sources with no words or zero weight are not sampled. Ties in size are broken by a hash of ``seed``, id and
    text, so the result is deterministic regardless of partitioning.

    Args:
        weights: a mapping from source to weight, defaulting to 0; or a sequence of weights assigned round-robin to
            the sources, in code point order with null last.

    Returns:
        For each row: ``doc_id``, its ``size`` in words, ``source_size``, the source's ``target``, the sampled word
        count as ``taken``, ``source`` and ``copies``.
    """
    plan = _build_plan(docs, lit(0), weights, budget, max_copies, seed)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from `plan_mix`. Texts are shuffled once, to join with the plan."""
    content_hash = xxhash64(
        *(
            part
            for column in quoted_columns(docs)
            for part in (column.isNull(), column.cast("string"))
        )
    )
    row_key = struct(doc_id().alias("doc_id"), content_hash.alias("content"))
    plan = _build_plan(docs, row_key, weights, budget, max_copies, seed).filter(
        "copies > 0"
    )
    return select_one_row_per_key(
        docs,
        row_key,
        plan.select(explode(array_repeat("row", col("copies").cast("int")))),
    )


def _build_plan(
    docs: DataFrame,
    row_key: Column,
    weights: Weights,
    budget: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "weights must be given, they and the budget not negative, and max_copies at least 1"
        )
    source = col("source").cast("string")
    doc_sizes = docs.select(
        doc_id().alias("doc_id"),
        source.alias("source"),
        coalesce(concat(lit("0"), source), lit("1")).alias("source_key"),
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64(lit(seed), doc_id(), sanitized_text()).alias("draw"),
        row_key.alias("row"),
    )
    doc_sizes = as_table(doc_sizes, "sizes")
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _with_targets(
        as_table(_with_weights(sources, weights), "sources"), budget, max_copies
    )

    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    source_rates = targets.select(
        "source_key",
        "source_size",
        "target",
        (sampling_rate * _PARTS).cast("decimal(24)").alias("expected"),
    )
    sort_columns = ["size", "draw", "row"]
    prefix_sums = with_prefix_sum(
        doc_sizes.join(source_rates, "source_key"),
        "before",
        col("expected"),
        sort_columns,
        ["source_key"],
    )
    start = col("before") + pmod(xxhash64(lit(seed), "source_key"), lit(_PARTS))
    num_copies = expr(f"(start + expected) div {_PARTS} - start div {_PARTS}")
    return prefix_sums.withColumn("start", start).withColumn("copies", num_copies)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_prefix_sum(sources, "rank", lit(1), ["source_key"])
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    weight = col("weight")
    max_words = col("source_size") * max_copies
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > max_words
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, max_words))),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - capped_words) / float(uncapped_weight),
        )
        prev_num_capped = num_capped

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import coalesce, concat, lit, xxhash64

from arrivalcast.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_same_rows, collect_rows

SCHEMA = "doc_id long, text string, source string"
# Sorted by code point; the last two strings would sort the other way in UTF-16.
SOURCES = ["", "B", "a", "empty", "hot", "￮", "😀", None]
_RNG = random.Random(0)
ROWS = [
    *(
        (
            n,
            generate_text(n, _RNG.randrange(1, 400)),
            _RNG.choice(["hot"] * 9 + ["B", "B", "", None]),
        )
        for n in range(500)
    ),
    (600, "tiny", "😀"),
    (601, "tiny too", "￮"),
    (602, None, "empty"),
    *[(603, generate_text(603, 50), "hot")] * 20,
    *((doc_id, text, "a") for doc_id, text in EDGE_CASE_ROWS),
]


def compute_reference_targets(sizes: dict, weights: dict, word_budget: float) -> dict:
    targets = {
        source: word_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source in weights
        if targets[source] > 2 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | compute_reference_targets(
            sizes, uncapped_weights, word_budget - sum(capped.values())
        )
        if capped
        else targets
    )


@pytest.fixture(scope="module")
def plan(spark):
    return collect_rows(
        mixing.plan_mix(documents(spark, ROWS, SCHEMA), **queries.MIX_PARAMS)
    )


def test_every_source_is_within_one_document_of_its_target(plan):
    sizes = {
        source: sum(
            len(words(text)) for _, text, doc_source in ROWS if doc_source == source
        )
        for source in SOURCES
    }
    targets = compute_reference_targets(
        sizes, dict(zip(SOURCES, [3, 1, 2] * 3)), 1.5 * sum(sizes.values())
    )
    expected = [
        (doc_id, len(words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in ROWS
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    for source, target in targets.items():
        source_rows = [
            (size, sampled, copies)
            for _, size, _, _, sampled, name, copies in plan
            if name == source
        ]
        rate = target / max(sizes[source], 1)
        assert all(
            sampled == size * copies and abs(copies - rate) < 1
            for size, sampled, copies in source_rows
        )
        assert abs(sum(sampled for _, sampled, _ in source_rows) - target) <= max(
            size for size, _, _ in source_rows
        )


def test_copy_counts_match_reference_systematic_sampler(spark, plan):
    # Use Spark only for the random values: a tiebreaker per row and an offset per source.
    tiebreaker = xxhash64(lit(0), "doc_id", coalesce("text", lit("")))
    offset = xxhash64(lit(0), coalesce(concat(lit("0"), "source"), lit("1")))
    rows = collect_rows(
        documents(spark, ROWS, SCHEMA).select(
            "doc_id", "text", "source", tiebreaker, offset
        )
    )
    sizes = {
        source: sum(
            len(words(text)) for _, text, doc_source in ROWS if doc_source == source
        )
        for source in SOURCES
    }
    targets = compute_reference_targets(
        sizes, dict(zip(SOURCES, [3, 1, 2] * 3)), Fraction(3, 2) * sum(sizes.values())
    )

    running_totals, expected = {}, []
    for doc_id, text, source, _, offset in sorted(
        rows, key=lambda row: (len(words(row[1])), row[3])
    ):
        previous_total = running_totals.get(source, Fraction(offset % 10**12, 10**12))
        running_totals[source] = previous_total + Fraction(
            targets[source], max(sizes[source], 1)
        )
        expected.append(
            (
                doc_id,
                len(words(text)),
                int(running_totals[source]) - int(previous_total),
            )
        )
    assert_same_rows(
        [(doc_id, size, copies) for doc_id, size, *_, copies in plan], expected
    )


def test_mix_contains_planned_copies_regardless_of_partitioning(spark, plan):
    docs_df = documents(spark, ROWS[::-1], SCHEMA).repartition(7)
    mixed_df = mixing.mix_sources(docs_df, **queries.MIX_PARAMS)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (doc_id, size, source)
        for doc_id, size, _, _, _, source, copies in plan
        for _ in range(copies)
    ]
    assert_same_rows(
        [(row[0], len(words(row[1])), row[2]) for row in collect_rows(mixed_df)],
        expected,
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_copies(spark):
    docs_df = documents(
        spark, [(1, "a b", "x"), (2, "a b c", None), (3, "a", "y")], SCHEMA
    )
    plan_df = mixing.plan_mix(docs_df, {"x": 1, None: 0.1}, budget=10, max_copies=3)
    assert_same_rows(
        plan_df.select("doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 9.0, 3), (3, 0.0, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix_sources(
        documents(spark, [], SCHEMA), **queries.MIX_PARAMS
    ).isEmpty()

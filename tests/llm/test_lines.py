import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from arrivalcast.llm.lines import LineIndex, deduplicate_lines, hash_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, stopping_at

FOOTER = "Subscribe to our Newsletter"
RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def compute_reference_line_dedup(
    rows: list[tuple], min_documents: int = 3
) -> list[tuple]:
    """Return the expected `RESULT_COLUMNS` rows, keeping each common line only in the first document containing it."""

    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(dict)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            docs_by_line[normalize(line)][row] = True
    common_lines = (
        line
        for line, docs in docs_by_line.items()
        if len(line) >= 20 and len(docs) >= min_documents
    )
    first_doc_by_line = {line: next(iter(docs_by_line[line])) for line in common_lines}
    cleaned_rows = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained_lines = [
            line for line in lines if first_doc_by_line.get(normalize(line), row) == row
        ]
        cleaned_rows.append(
            (
                row[0],
                row[1] and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return cleaned_rows


def sort_by_id_desc(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0)))


def page(seed: int) -> str:
    """Generate a page from a skewed line distribution: some lines occur in most pages, others in only two or three."""
    rng = random.Random(seed)
    lines = (
        generate_text(int(rng.paretovariate(0.4)), rng.choice([3, 4]))
        for _ in range(rng.randrange(12))
    )
    return "\n".join(
        rng.choice([line, line.upper(), f" \t{line}\x0b\r", ""]) for line in lines
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_matches_brute_force_for_any_batch_count(spark, batches):
    too_short = "😀" * 19
    min_length = "😀" * 20
    accented = "École Normale Supérieure"
    special_rows = [
        *((n, f"{too_short}\n {too_short} \n{min_length}\n") for n in (200, 201, 202)),
        *enumerate(
            [
                accented,
                accented.replace("N", "n"),
                accented.replace("S", "s"),
                accented.lower(),
            ],
            210,
        ),
        *enumerate([FOOTER, f"\N{NO-BREAK SPACE}{FOOTER}", f"{FOOTER}\n{FOOTER}"], 220),
        (None, f"a\n{FOOTER}"),
        *[(219, f"{FOOTER}\nb")] * 2,
        *[
            (230, "only ever in two documents\n" * 3),
            (231, "only ever in two documents"),
        ]
        * 2,
        (-1, "\n".join(f"{FOOTER}\n{n}" for n in range(30_000))),
    ]
    rows = [*((n, page(n)) for n in range(150)), *special_rows, *EDGE_CASE_ROWS]
    docs_df = documents(spark, rows).withColumns(
        {name: lit(0) for name in ("document", "lines", "hash", "n_lines")}
    )
    cleaned_df = deduplicate_lines(docs_df, batches=batches)
    expected = compute_reference_line_dedup(sort_by_id_desc(rows))
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "document",
        "lines",
        "hash",
        "n_lines",
        "n_dropped",
    ]
    assert 50 < sum(row[3] > 0 for row in expected) < 140
    assert_same_rows(cleaned_df.select(*RESULT_COLUMNS), expected)


def test_exactly_one_document_keeps_common_line_when_ids_are_duplicated(spark):
    cleaned_df = deduplicate_lines(
        documents(spark, [(None, f"{FOOTER}\n{n}") for n in range(3)])
    )
    assert_same_rows(cleaned_df.select("n_dropped"), [(0,), (1,), (1,)])


def test_stored_index_compacts_runs_and_tolerates_failures_and_replays(
    spark, tmp_path, capsys
):
    path = str(tmp_path / "it's an index")
    batches_per_run = []
    batches = [
        [(n, page(n)) for n in range(10 * batch, 10 * batch + 10)] for batch in range(7)
    ]
    for batch_id, rows in enumerate(batches):
        index, lines_df = LineIndex(
            spark, path, buckets=2 + batch_id, ratio=3
        ), hash_lines(documents(spark, rows))
        # Inject a failure before a batch commit, before a compaction commit, and before merged runs are expired.
        if failing_move := {1: 1, 2: 2, 5: 3}.get(batch_id):
            with stopping_at("move", failing_move):
                index.add(batch_id, lines_df)
        index.add(batch_id, lines_df)
        index.add(batch_id, lines_df)
        batches_per_run.append([run.last - run.first + 1 for run in index.runs()])
    assert batches_per_run == [[1], [1, 1], [3], [3, 1], [3, 1, 1], [6], [6, 1]]
    assert len(list(tmp_path.glob("*/**/hashes/*.parquet"))) == 2 * index.buckets == 4

    rows = [row for batch in batches for row in sort_by_id_desc(batch)]
    assert_same_rows(
        index.clean(documents(spark, rows), min_documents=2).select(*RESULT_COLUMNS),
        compute_reference_line_dedup(rows, 2),
    )
    # Batch 4 was compacted with five other batches, which contribute to the counts but are not deduplicated.
    expected = [row for row in compute_reference_line_dedup(rows) if row[0] // 10 == 4]
    expected += compute_reference_line_dedup(
        [row for row in rows if row[0] // 10 != 4], min_documents=100
    )
    assert_same_rows(
        index.clean(documents(spark, rows), batch=4).select(*RESULT_COLUMNS), expected
    )
    assert (
        len(list(tmp_path.glob("*/batches-0-5-*/tallies/*.parquet"))) == index.buckets
    )
    with pytest.raises(ValueError, match="batch 7 must be added"):
        index.add(8, lines_df)

    for lookup, join_type in ((index.unseen, "LeftAnti"), (index.common, "LeftOuter")):
        lookup(lines_df).explain()
        plan = capsys.readouterr().out
        assert (
            len(re.findall(f"SortMergeJoin.*{join_type}", plan))
            == plan.count("Bucketed: true")
            == 2
        )
        assert "Exchange" not in plan.partition("Scan ExistingRDD")[2]


def test_ingest_writes_each_batch_once_and_dedups_against_current_and_earlier_batches(
    spark, tmp_path
):
    index = LineIndex(spark, str(tmp_path / "index"), buckets=2)
    output_path = str(tmp_path / "clean")
    first_batch = [(2, f"a\n{FOOTER}"), (1, FOOTER), (None, None)]
    second_batch = [(3, f"{FOOTER}\nb\n{FOOTER}")] * 2
    index.ingest(
        0, documents(spark, first_batch).withColumn("batch", lit("clash")), output_path
    )
    # Fail after the batch is committed to the index but before its documents are visible in the output.
    with stopping_at("move", 2):
        index.ingest(1, documents(spark, second_batch), output_path)
    assert not (tmp_path / "clean/batch=1").exists()
    for _ in range(2):
        index.ingest(1, documents(spark, second_batch), output_path)

    expected = [
        *((0, *row) for row in compute_reference_line_dedup(first_batch)),
        *[(1, 3, "b", 3, 2)] * 2,
    ]
    assert_same_rows(
        spark.read.parquet(output_path).select("batch", *RESULT_COLUMNS), expected
    )
    assert not list(tmp_path.glob("clean/_*/*"))


def test_empty_input_returns_no_rows_and_empty_index_drops_no_lines(spark, tmp_path):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
    cleaned_df = LineIndex(spark, str(tmp_path)).clean(
        documents(spark, [(n, FOOTER) for n in range(3)])
    )
    assert_same_rows(
        cleaned_df.select(*RESULT_COLUMNS), [(n, FOOTER, 1, 0) for n in range(3)]
    )

"""Check that queries match their reference SQL, and that queries without one handle edge-case input."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from arrivalcast.queries.catalog import named_queries, get_reference_sql
from tests.support import assert_same_rows, collect_rows, run_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future of its columns and rows. The queries are small, so run concurrently."""

    def run_query(name: str, tables: str) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name](spark, folders[tables])
        return result_df.columns, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_result_matches_reference_sql(results, folders, name, tables):
    columns, rows = results[name, tables].result()
    expected = run_sql(get_reference_sql(QUERIES[name]), folders[tables])
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())
    assert rows or tables != "awkward"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_fitted_values_are_finite_and_empty_input_returns_no_rows(
    results, name, tables
):
    _, rows = results[name, tables].result()
    assert bool(rows) == (tables == "awkward")
    assert np.isfinite(
        [value for row in rows for value in row if isinstance(value, float)]
    ).all()

"""Test helpers for comparing Spark and DuckDB results, building small inputs, and injecting faults."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from arrivalcast.storage.files import FileSystem

FIRST_DAY = date(2017, 1, 1)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=int(offset))


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.execute(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats within ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        ), (left, right)
    assert len(actual) == len(expected)


def make_arrivals_from_counts(
    spark: SparkSession, counts: dict[str, np.ndarray]
) -> DataFrame:
    """Expand each hospital's day-by-hour count matrix, starting at `FIRST_DAY`, into one row per arrival."""
    tables = []
    for hospital, matrix in counts.items():
        days, hours = (
            np.repeat(index.ravel(), matrix.astype(int).ravel())
            for index in np.indices(matrix.shape)
        )
        columns = {
            "hospital": pa.array([hospital] * len(days), pa.string()),
            "date": pa.array(np.datetime64(FIRST_DAY) + days),
            "hour": pa.array(hours + 1, pa.int32()),
        }
        tables.append(pa.table(columns))
    return spark.createDataFrame(pa.concat_tables(tables))


@contextmanager
def before_call(
    operation: str, number: int, interruption: Callable[[], None]
) -> Iterator[None]:
    """Patch a `FileSystem` method to run ``interruption`` just before its ``number``-th call within the block."""
    original = getattr(FileSystem, operation)
    call_counter = count(1)

    def wrapper(*args):
        if next(call_counter) == number:
            interruption()
        return original(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, operation, wrapper)
        yield


@contextmanager
def stopping_at(operation: str, number: int) -> Iterator[None]:
    """Simulate a crash just before the ``number``-th call of a `FileSystem` method and expect the block to raise."""

    def simulate_crash() -> None:
        raise OSError("stopped")

    with before_call(operation, number, simulate_crash), pytest.raises(
        OSError, match="stopped"
    ):
        yield


def _row_sort_key(row: tuple) -> tuple:
    return (
        [repr(value) for value in row if not isinstance(value, float)],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right

"""Tests for the stored output and memory usage of registration validation."""

import json
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from arrivalcast.plans.quarantine import (
    QuarantineResult,
    validate_and_split_registrations,
)
from arrivalcast.schemas import LOCATION, REGISTRATION_TIME
from arrivalcast.settings import HistoryWindow
from tests.support import assert_same_rows


def registrations(spark: SparkSession, num_rows: int) -> DataFrame:
    """Create synthetic registrations in a single partition. Every fourth row has a null location."""
    return spark.range(num_rows, numPartitions=1).withColumns(
        {
            REGISTRATION_TIME: lit("03/01/2019 06:10:00"),
            LOCATION: when(col("id") % 4 > 0, "North Main"),
        }
    )


def triage(df: DataFrame, output_dir: Path) -> QuarantineResult:
    return validate_and_split_registrations(
        df, ["North"], HistoryWindow(date(2019, 3, 5)), str(output_dir)
    )


def measure_peak_task_memory(
    spark: SparkSession, log_path: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return its peak per-task execution memory, using an event log written to ``log_path``."""
    jvm = spark.sparkContext._jvm
    scala_sc = spark.sparkContext._jsc.sc()
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_path.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_path.parent.as_uri()),
        conf,
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        action()
        scala_sc.listenerBus().waitUntilEmpty()
    finally:
        scala_sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, log_path.read_text().splitlines())
    return max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


def test_peak_task_memory_does_not_grow_with_row_count(spark, tmp_path):
    small_peak = measure_peak_task_memory(
        spark,
        tmp_path / "few",
        lambda: triage(registrations(spark, 1_000), tmp_path / "a"),
    )
    large_peak = measure_peak_task_memory(
        spark,
        tmp_path / "many",
        lambda: triage(registrations(spark, 100_000), tmp_path / "b"),
    )
    assert large_peak <= small_peak


def test_accepted_and_quarantined_rows_are_readable_as_one_dataset(spark, tmp_path):
    triage(registrations(spark, 4), tmp_path / "triage")
    stored_df = spark.read.parquet(str(tmp_path / "triage")).select(
        "id", "outcome", "reason"
    )
    assert_same_rows(
        stored_df,
        [
            (0, "quarantined", "no_site"),
            *((row_id, "accepted", None) for row_id in (1, 2, 3)),
        ],
    )


def test_existing_output_dir_raises_and_is_left_unchanged(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        triage(registrations(spark, 4), tmp_path)
    assert not any(tmp_path.iterdir())

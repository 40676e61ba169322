"""Tests for the daily job, using synthetic extracts written to a real directory."""

import csv
import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from arrivalcast import cli
from arrivalcast.operators.deliveries import parse_lines
from arrivalcast.solvers import volume

HEADER = "Patient_Registration_Time|LOC_NAME"
MONDAY, TUESDAY, WEDNESDAY = (date(2019, 3, day) for day in (4, 5, 6))


class SimulatedFailure(Exception):
    pass


def make_visit_lines(location: str, days: int) -> list[str]:
    times = (
        datetime(2019, 3, 3, hour) - timedelta(days=offset)
        for offset in range(days)
        for hour in range(6, 20)
    )
    return [
        f"{time:%m/%d/%Y %H:%M:%S}|{location}"
        for time in times
        for _ in range(1 + (time.day + time.hour) % 3)
    ]


def test_cli_lists_and_runs_named_queries(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0 and "\nsite_rule_audit: " in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "site_rule_audit",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )
    assert {
        row.status for row in spark.read.parquet(str(tmp_path / "audit")).collect()
    } == {"active", "shadowed"}

"""Tests for the physical plan properties that queries need to scale on a cluster."""

import re

import pytest

from arrivalcast.queries.catalog import named_queries


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    """Yield a function that returns a named query's physical plan with automatic broadcast joins disabled."""

    def explain(name: str) -> str:
        named_queries()[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield explain
    for name in conf_overrides:
        spark.conf.unset(name)


@pytest.mark.parametrize("name", ["clean_registrations", "serial_to_timestamp"])
def test_row_level_transforms_have_no_shuffle_join_or_python_udf(plan, name):
    assert not re.search("Exchange|Join|Python|Arrow", plan(name))


@pytest.mark.parametrize("name", ["day_index", "tag_admit_type", "union_extracts"])
def test_lookup_joins_do_not_shuffle_raw_rows(plan, name):
    assert not re.search(r"\bExchange", plan(name))


def test_raw_rows_are_parsed_once_and_scan_is_pruned_to_two_columns(plan):
    plan_text = plan("site_coverage")
    assert plan_text.count("(?s)St. Ode") == 1
    assert (
        "ReadSchema: struct<patient_registration_time:string,loc_name:string>"
        in plan_text
    )


@pytest.mark.parametrize(
    "name", ["observed_counts", "occupancy_labels", "fit_readiness", "fit_diagnostics"]
)
def test_arrivals_are_scanned_once_and_partially_aggregated_before_first_shuffle(
    plan, name
):
    plan_text = plan(name)
    assert (
        plan_text.count("FileScan") == 1
        and "partial_count" in plan_text.rpartition("Exchange")[2]
    )


@pytest.mark.parametrize(
    "name",
    ["forecast_sites", "forecast_by_admit_type", "forecast_grid", "score_saved_models"],
)
def test_future_hours_are_generated_after_last_shuffle_and_scored_in_jvm(plan, name):
    downstream_plan = plan(name).rpartition("Generate")[0]
    assert downstream_plan and not re.search(
        "Exchange|Join|Python|Arrow", downstream_plan
    )


def test_hospital_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(hospital,Aldermarsk Central\)",
        plan("select_sites"),
    )


@pytest.mark.parametrize("name", ["observed_panel", "site_rule_audit"])
def test_dense_results_avoid_cross_joins(plan, name):
    assert not re.search("Cartesian|NestedLoop", plan(name))


def test_peak_shifts_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan("peak_shifts"))

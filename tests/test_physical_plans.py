"""Test physical plan properties that query results cannot verify."""

import re

import pytest

from skyherald.operators import merge, pushes
from skyherald.operators.fanout import fan_out
from skyherald.plans.common import SNAPSHOT_AT, load_audience
from skyherald.plans.registry import PLANS
from skyherald.sources.tables import TableFolder


@pytest.fixture(autouse=True)
def tables_count_as_large(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "alert_reach",
        "changes_with_last_reading",
        "condition_cooccurrence",
        "custom_scope_targets",
        "delivery_backlog",
        "fan_out_alerts",
        "feed_coverage_gaps",
        "flight_alert_exposure",
        "route_diagnostics",
        "toggle_alerts",
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, sample_dir, explain, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", explain(PLANS[name](spark, sample_dir))
    )


def test_reports_are_partially_aggregated_before_first_shuffle(
    spark, sample_dir, explain
):
    plan = explain(PLANS["preview_alert_changes"](spark, sample_dir))
    scan_stage = plan[: plan.index("FileScan parquet [seq")].rpartition("Exchange")[2]
    assert "partial_max" in scan_stage


def test_catalog_is_broadcast_when_auto_broadcast_is_disabled(
    spark, sample_dir, explain
):
    plan = explain(PLANS["approx_noisy_targets"](spark, sample_dir))
    assert "hashpartitioning(condition_id" not in plan


def test_fetch_does_not_shuffle_after_fan_out(spark, sample_dir, explain):
    tables = TableFolder(spark, sample_dir)
    audience = load_audience(tables, SNAPSHOT_AT)
    fetches = pushes.build_fetches_at(audience.listeners(), SNAPSHOT_AT)
    plan = explain(
        pushes.build_fetch_pushes(
            fetches, merge.current_versions(tables.read("alerts")), audience
        )
    )
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_flights_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, explain
):
    plan = explain(PLANS["subscription_flights"](spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters: .*In\(status.*GreaterThan\(arrival_time", plan)
    assert "flight_number" not in plan


def test_filter_scopes_share_one_scan(spark, sample_dir, explain):
    plan = explain(PLANS["custom_scope_targets"](spark, sample_dir), "formatted")
    assert plan.count("flights.parquet") == 1

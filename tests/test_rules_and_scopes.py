"""Test user-configurable threshold rules, scopes and constraints."""

import json
import math
from datetime import datetime

import pytest

from skyherald.functions.literals import timestamp_literal
from skyherald.jobs import names
from skyherald.operators import catalog, scopes, thresholds
from skyherald.plans import subscriptions
from skyherald.plans.specs import load_spec_sql
from skyherald.sources.tables import literal_table
from tests.support import at, query, table, collect_sorted_tuples

SCOPE_SCHEMA = "flight_id int, source_airport_id int, destination_airport_id int"


@pytest.fixture(scope="module")
def stock_catalog(spark):
    templates = catalog.build_default_templates(spark)
    return catalog.condition_catalog(
        catalog.resolve_conditions(catalog.DEFAULT_RULES, templates), templates
    )


def test_default_conditions_are_numbered_in_template_order(stock_catalog):
    rows = collect_sorted_tuples(
        stock_catalog, "condition_id", "name", "target_type", "threshold", "direction"
    )
    assert [row[0] for row in rows] == list(range(1, 17))
    assert rows[0] == (1, "low_altitude", "flight", -3000, "below")
    assert rows[7] == (8, "arrival_delay", "destination_airport", 15, "above")


def test_seeding_keeps_only_rules_with_matching_template(spark, awkward_dir):
    assert collect_sorted_tuples(subscriptions.seed_conditions(spark, awkward_dir)) == [
        (1, 1, "low_fuel", "flight", -20, 3, "below"),
        (2, 2, "fog", "destination_airport", 200, 1, "below"),
        (3, 3, "wind", "source_airport", 30, 2, "above"),
        (4, 5, "high_speed", "runway", 500, 2, "above"),
        (5, 9, "snowfall", "flight", 2, 2, "above"),
    ]
    custom_rules = [("wind", 50, 3), ("hail", 1, 1), ("wind", 20, 1), ("fog", 9, 2)]
    seeded = subscriptions.seed_conditions(spark, awkward_dir, rules=custom_rules)
    assert collect_sorted_tuples(seeded, "condition_id", "threshold") == [
        (1, 9),
        (2, 50),
        (3, 20),
    ]


@pytest.mark.parametrize("byte_limit", [16, 10**6])
def test_explode_by_condition_returns_cross_product_regardless_of_broadcast_limit(
    spark, monkeypatch, byte_limit
):
    monkeypatch.setattr(catalog, "MAX_BROADCAST_BYTES", byte_limit)
    exploded = catalog.explode_by_condition(
        spark.range(2).toDF("follower"), spark.range(9)
    )
    assert collect_sorted_tuples(exploded) == [
        (follower, condition) for follower in range(2) for condition in range(9)
    ]


def test_readings_are_evaluated_with_strict_inequality_or_rejected_with_reason(
    spark, stock_catalog
):
    fog_id, wind_id = 4, 5
    cases = [
        ((fog_id, 1, 150.0), True),
        ((fog_id, 1, 200.0), False),
        ((wind_id, 1, 30.0), False),
        ((wind_id, 1, 30.5), True),
        ((None, None, None), "null_condition"),
        ((99, None, None), "unknown_condition"),
        ((fog_id, None, None), "null_target"),
        ((fog_id, 1, None), "null_value"),
        ((fog_id, 1, math.nan), "not_finite"),
        ((fog_id, 1, -math.inf), "not_finite"),
    ]
    readings = table(
        spark, "readings", [(seq, *row, "", at()) for seq, (row, _) in enumerate(cases)]
    )
    actual = collect_sorted_tuples(
        thresholds.evaluate_thresholds(readings, stock_catalog), "seq", "is_on"
    )
    actual += collect_sorted_tuples(
        thresholds.get_rejected_readings(readings, stock_catalog), "seq", "reason"
    )
    assert actual == [(seq, expected) for seq, (_, expected) in enumerate(cases)]


def test_scope_accepts_named_view_and_skips_null_ids(spark):
    literal_table(
        spark, [(1, None, 7), (None, 7, 7)], SCOPE_SCHEMA
    ).createOrReplaceTempView("charters")
    scoped_flights = scopes.custom_scopes(
        table(spark, names.SUBSCRIPTIONS, [(5, "Five", "charters")]),
        table(spark, names.FLIGHTS, []),
        [scopes.Scope("it's chartered", view="charters", watchers=["5", "6"])],
        at(),
    )
    assert collect_sorted_tuples(
        scopes.subscription_targets(scoped_flights, "scope_name")
    ) == [
        (5, "it's chartered", "destination_airport", 7),
        (5, "it's chartered", "flight", 1),
        (5, "it's chartered", "source_airport", 7),
    ]


def test_rejects_scope_missing_required_id_column(spark):
    view = literal_table(spark, [], SCOPE_SCHEMA).drop("source_airport_id")
    known_subscriptions = table(spark, names.SUBSCRIPTIONS, [])
    flights = table(spark, names.FLIGHTS, [])
    with pytest.raises(ValueError, match="'partial' lacks source_airport_id"):
        scopes.custom_scopes(
            known_subscriptions, flights, [scopes.Scope("partial", view=view)], at()
        )


def test_provisioning_creates_view_per_home_airport(spark, awkward_dir):
    subscriptions.provision_subscriptions(spark, awkward_dir)
    expected_views_sql = f"""
        SELECT view_name, list(f.id ORDER BY f.id) AS flight_ids
        FROM ({load_spec_sql("provision_subscriptions")}) s
        JOIN ({load_spec_sql("split_active_flights")}) f ON f.destination_airport_id = s.id
        WHERE is_active AND s.id IN (SELECT id FROM ({load_spec_sql("home_airports")}))
        GROUP BY ALL"""
    views = query(awkward_dir, expected_views_sql).to_pylist()
    assert views
    for view in views:
        flights = spark.table("`" + view["view_name"].replace("`", "``") + "`")
        assert [flight_id for flight_id, *_ in collect_sorted_tuples(flights)] == view[
            "flight_ids"
        ]


def test_active_and_inactive_flights_have_separate_views(spark, awkward_dir):
    flagged = collect_sorted_tuples(
        subscriptions.split_active_flights(spark, awkward_dir), "id", "is_active"
    )
    active = collect_sorted_tuples(spark.table("active_flights"), "id", "true")
    assert (
        sorted(
            active
            + collect_sorted_tuples(spark.table("inactive_flights"), "id", "false")
        )
        == flagged
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2026, 2, 3, 12))

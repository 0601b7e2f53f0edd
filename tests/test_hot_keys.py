"""Test that skew-handling operators return exact results and distribute the work for hot keys."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from skyherald.analytics import audience
from skyherald.operators import broadcasts, catalog, holds, shards
from skyherald.operators.fanout import Audience
from skyherald.operators.ids import fill_missing_ids
from skyherald.operators.medians import lower_medians
from skyherald.operators.sequences import (
    SLICE,
    Sequences,
    last_non_null,
    lowest,
    running_sum,
)
from skyherald.sources.tables import literal_table
from tests.support import at, collect_sorted_tuples


def test_hot_key_is_split_across_partitions_and_aggregated_exactly(spark):
    df = spark.range(240_000).selectExpr(
        "IF(id % 3 = 0, 500, id % 1000) AS key",
        "id AS turn",
        "IF(id % 50000 < 40000, NULL, pmod(xxhash64(id), 100)) AS value",
    )
    sequences = Sequences.of(df, ["key"], ["turn"])
    partition_counts = sequences.rows.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts.collect()) < 240_000 / 5

    actual = sequences.look_back(
        a=running_sum("value"), b=lowest("value"), c=last_non_null("value")
    ).result()
    window = "OVER (PARTITION BY key ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = df.selectExpr(
        "*",
        f"sum(value) {window}",
        f"min(value) {window}",
        f"last(value, true) {window}",
    )
    assert actual.count() == 240_000 and actual.exceptAll(expected).isEmpty()


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(1_000_000).selectExpr("id % 16 AS key", "id AS turn")
    assert SLICE not in Sequences.of(df, ["key"], ["turn"]).rows.columns


def test_new_ids_are_unique_deterministic_and_above_existing_ids(spark):
    df = spark.range(200_000).selectExpr(
        "id DIV 2 AS key", "IF(id < 10, id DIV 2, NULL) AS id"
    )
    existing_ids = literal_table(spark, [(2**40,), (4,)], "id bigint")

    ids = fill_missing_ids(df, ["key"], existing_ids).distinct()

    assert ids.count() == ids.select("id").distinct().count() == 100_000
    assert collect_sorted_tuples(ids.filter(f"id <= {2**40}")) == [
        (n, n) for n in range(5)
    ]
    assert (
        fill_missing_ids(df.repartition(5), ["key"], existing_ids)
        .subtract(ids)
        .isEmpty()
    )


def test_sharding_splits_skewed_subscriptions_and_preserves_join_result(spark):
    recipients = spark.range(3_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 100) AS subscription_id"
    )
    alerts = spark.range(300).selectExpr(
        "id AS alert_id", "id % 60 - 1 AS subscription_id"
    )
    targets = spark.range(100_000).selectExpr(
        "IF(id < 1000, id % 200 - 1, 7) AS subscription_id"
    )

    sharded, replicated = shards.shard_evenly(recipients, alerts, targets, "id")

    actual = sharded.join(replicated, ["subscription_id", shards.SHARD])
    expected = recipients.join(alerts, "subscription_id")
    assert collect_sorted_tuples(actual, "id", "alert_id") == collect_sorted_tuples(
        expected, "id", "alert_id"
    )
    assert set(
        collect_sorted_tuples(sharded.filter(f"{shards.SHARD} > 2"), "subscription_id")
    ) == {(-1,), (7,)}


def test_stale_cursor_does_not_inflate_join_for_other_subscribers(spark):
    fetches = spark.range(2_000).selectExpr(
        "1L AS subscription_id",
        "id AS user_subscription_id",
        "timestamp_seconds(1000000) AS push_ts",
        "timestamp_seconds(IF(id = 0, 0, 999995)) AS cursor",
    )
    alerts = spark.range(1, 1001).selectExpr(
        "1L AS subscription_id",
        "timestamp_seconds(1000 * id) AS updated_at",
        "timestamp(NULL) AS valid_from",
    )

    sharded, replicated = shards.shard_by_lag(fetches, alerts, alerts)

    assert (
        sharded.join(replicated, ["subscription_id", shards.SHARD]).count()
        == 1_000 + 1_999
    )


def test_join_size_grows_linearly_with_batch_backlog(spark):
    batches = spark.range(1, 501).selectExpr(
        "1L AS subscription_id",
        "1L AS user_subscription_id",
        "timestamp_seconds(300 * id) AS push_ts",
        "timestamp_seconds(300 * id - 300) AS cursor",
    )
    changes = batches.selectExpr(
        "subscription_id", "push_ts AS updated_at", "push_ts AS valid_from"
    )

    sharded, replicated = shards.shard_by_lag(batches, changes, changes)

    assert (
        500
        <= sharded.join(replicated, ["subscription_id", shards.SHARD]).count()
        <= 2 * 500
    )


def test_digest_avoids_cross_product_of_users_and_alerts(spark, monkeypatch):
    row_counts = []

    def track_row_count(function):
        return lambda df, *args: row_counts.append(df.count()) or function(df, *args)

    for name in ("materialize", "_ranked"):
        monkeypatch.setattr(audience, name, track_row_count(getattr(audience, name)))
    monkeypatch.setattr(
        audience,
        "pair",
        lambda *args: track_row_count(lambda df: df)(shards.pair(*args)),
    )
    user_count = 300
    alert_count = 400
    target_type_expr = "'flight' AS target_type"
    alerts = spark.range(alert_count).selectExpr(
        "id",
        "1L AS condition_id",
        "id AS target_id",
        target_type_expr,
        "true AS is_on",
        "timestamp_seconds(id) AS updated_at",
    )
    overlapping_audience = Audience(
        spark.range(2 * alert_count).selectExpr(
            "id % 2 AS subscription_id", "id DIV 2 AS target_id", target_type_expr
        ),
        spark.range(2 * user_count).selectExpr(
            "id", "id DIV 2 AS user_id", "id % 2 AS subscription_id"
        ),
        spark.range(2 * user_count).selectExpr(
            "id", "id AS user_subscription_id", "1L AS condition_id", "true AS is_on"
        ),
    )
    conditions = literal_table(spark, [(1, 3)], "id bigint, severity int")

    digests = audience.build_user_digests(
        alerts, overlapping_audience, conditions, top=2
    )

    assert (
        collect_sorted_tuples(digests, "alert_count", "top_alert_ids")
        == [(alert_count, [399, 398])] * user_count
    )
    assert max(row_counts) <= 2 * alert_count


def test_collect_distinct_values_enforces_cardinality_limit(spark):
    assert catalog.collect_distinct_values(
        spark.range(10**5).selectExpr("2 - id % 3 AS id"), "id"
    ) == [0, 1, 2]
    with pytest.raises(ValueError, match="different values of id"):
        catalog.collect_distinct_values(spark.range(10**5), "id")


def test_only_small_tables_are_broadcast(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    small, large = spark.range(10), spark.range(10**8)
    assert has_broadcast_hint(
        broadcasts.broadcast_if_small(small, small)
    ) and has_broadcast_hint(broadcasts.materialize_and_broadcast_if_small(small))
    assert not has_broadcast_hint(broadcasts.broadcast_if_small(small, large))
    assert not has_broadcast_hint(broadcasts.materialize_and_broadcast_if_small(large))


def test_medians_are_exact_for_groups_of_any_size(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 5, 120_000)
    }
    groups[0] = [1.0] * 30_000 + [2.0] * 30_000
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = lower_medians(
        literal_table(spark, rows, "key int, value double"), "key", "value", "m"
    )
    assert dict(collect_sorted_tuples(medians)) == {
        key: statistics.median_low(values) for key, values in groups.items()
    }


def collect_hold_expiries(spark, reports, hold_duration, order=holds.EVENT_TIME_ORDER):
    schema = "seq bigint, condition_id bigint, target_id bigint, received_at timestamp, is_on boolean"
    df = literal_table(
        spark, [(seq, 1, 1, *report) for seq, report in enumerate(reports)], schema
    )
    return [
        expiry
        for _, expiry in collect_sorted_tuples(
            holds.apply_holds(df, hold_duration, order), "seq", "held_until"
        )
    ]


def test_repeated_alarm_does_not_extend_hold(spark):
    reports = [
        (at(0), False),
        (at(0), True),
        (at(1), False),
        (at(2), True),
        (at(3), False),
    ]
    assert collect_hold_expiries(spark, reports, timedelta(minutes=3)) == [
        None,
        at(3),
        at(3),
        at(3),
        None,
    ]

"""Tests that a streaming job step avoids unnecessary scans, row replication and shuffles."""

import random

import pytest

from skyherald.jobs import names
from skyherald.operators import broadcasts, fanout, preferences, pushes, shards
from skyherald.operators.catalog import build_default_templates
from skyherald.sources.scratch import materialize
from skyherald.sources.tables import literal_table
from skyherald.streaming.runner import drain
from tests.support import at, table, collect_sorted_tuples


def make_audience(spark, num_followers):
    """Build an audience with one flight subscription whose followers have conditions 1 and 2 enabled."""
    preference_rows = [
        (2 * n + condition, n, condition, True, None, None)
        for n in range(num_followers)
        for condition in (1, 2)
    ]
    return fanout.Audience(
        literal_table(
            spark,
            [(1, 7, "flight")],
            "subscription_id bigint, target_id bigint, target_type string",
        ),
        table(
            spark,
            names.USER_SUBSCRIPTIONS,
            [(n, n, 1, at(-5), None) for n in range(num_followers)],
        ),
        table(spark, names.PREFERENCES, preference_rows),
    )


def make_changes_df(spark, minutes):
    rows = [(1, at(minute), 1, 7, "flight") for minute in minutes]
    schema = "id bigint, batch_ts timestamp, condition_id bigint, target_id bigint, target_type string"
    return literal_table(spark, rows, schema)


@pytest.mark.parametrize(
    "most_events", [10, 300], ids=["few events", "a restless follower"]
)
def test_builds_event_timeline_only_for_followers_with_many_events(
    spark, monkeypatch, most_events
):
    rng = random.Random(most_events)
    minutes = range(0, 60, 5)
    event_counts = [0, 1, 6, most_events]
    events = [
        (
            at(rng.choice(minutes)),
            1000 * follower + n,
            follower,
            rng.choice([1, 2]),
            n % 3 == 1,
        )
        for follower, count in enumerate(event_counts)
        for n in range(count)
    ]
    expected = [
        (follower, at(minute))
        for follower in range(len(event_counts))
        for minute in minutes
        if [
            True,
            *(
                is_on
                for ts, _, *key, is_on in sorted(events)
                if key == [follower, 1] and ts <= at(minute)
            ),
        ][-1]
    ]
    timeline_row_counts = []
    monkeypatch.setattr(
        fanout,
        "slices_needed",
        lambda df, keys: timeline_row_counts.append(df.count()) or 1,
    )
    schema = "changed_at timestamp, seq bigint, user_subscription_id bigint, condition_id bigint, is_on boolean"

    affected_df = fanout.find_affected_listeners(
        make_changes_df(spark, minutes),
        make_audience(spark, len(event_counts)),
        literal_table(spark, events, schema),
    )

    assert (
        collect_sorted_tuples(affected_df, "user_subscription_id", "batch_ts")
        == expected
    )
    assert timeline_row_counts == ([300] if most_events == 300 else [])


def test_derives_cursors_from_materialized_listeners_without_shuffle(spark, capsys):
    audience = make_audience(spark, 1)
    affected_df = fanout.find_affected_listeners(
        make_changes_df(spark, [0, 5, 20]), audience
    )
    materialized_df = materialize(pushes.with_previous_batch(affected_df), "affected")

    fetches_df = pushes.build_batch_fetches(
        materialized_df, table(spark, names.ALERTS, []), audience
    )

    fetches_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted_tuples(fetches_df, "push_ts", "cursor") == [
        (at(0), at(-5)),
        (at(5), at(0)),
        (at(20), at(5)),
    ]


def test_replicates_alerts_per_time_bucket_only_for_hot_subscriptions(spark):
    fetches_df = spark.range(510).selectExpr(
        "IF(id < 10, 1L, 2L) AS subscription_id",
        "id AS user_subscription_id",
        "timestamp_seconds(IF(id < 10, bigint(pow(8, id)), 300 * id)) AS push_ts",
        "timestamp_seconds(IF(id < 10, 0, 300 * id - 300)) AS cursor",
    )
    changes_df = fetches_df.selectExpr(
        "subscription_id", "push_ts AS updated_at", "push_ts AS valid_from"
    )

    sharded_df, replicated_df = shards.shard_by_lag(
        fetches_df, changes_df, changes_df, shards.find_hot_subscriptions(fetches_df)
    )

    pairs_df = shards.pair(sharded_df, replicated_df, ["subscription_id"])
    is_due = "updated_at > cursor AND valid_from <= push_ts"
    baseline_df = fetches_df.join(changes_df, "subscription_id")
    columns = ["user_subscription_id", "updated_at"]
    assert collect_sorted_tuples(
        pairs_df.filter(is_due), *columns
    ) == collect_sorted_tuples(baseline_df.filter(is_due), *columns)
    assert replicated_df.filter("subscription_id = 1").count() == 10
    assert pairs_df.filter("subscription_id = 2").count() <= 2 * 500


def test_small_audience_is_not_treated_as_large_after_join(spark):
    small_audience = make_audience(spark, 1_000)
    preferences_df = preferences.apply_overrides(
        small_audience.preferences, small_audience.preferences
    )
    audience = fanout.Audience(
        small_audience.targets, small_audience.user_subscriptions, preferences_df
    )
    assert audience.around_changes(make_changes_df(spark, [0])) is audience


def test_batch_is_sparse_only_when_much_smaller_than_tables(spark):
    large_df = spark.range(10**7)
    assert broadcasts.is_sparse_batch(
        spark.range(10**3), large_df
    ) and not broadcasts.is_sparse_batch(spark.range(10**6), large_df)

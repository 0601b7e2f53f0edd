"""Batch plans that deliver alerts to followers: fan-out, notifications and pushes."""

import json
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyherald.functions.literals import timestamp_literal
from skyherald.jobs import delivery, ingest, names, setup
from skyherald.operators import fanout, notifications, pushes
from skyherald.operators.merge import current_versions
from skyherald.plans.common import (
    FEEDS_END_AT,
    SNAPSHOT_AT,
    load_audience,
    load_staged_changes,
    open_seeded_store,
    overwrite_and_read,
)
from skyherald.schemas import STORED_TABLES
from skyherald.sources.scratch import materialize
from skyherald.sources.store import Step, Store, Transaction
from skyherald.sources.tables import TableFolder, literal_table


def fan_out_alerts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Join each alert to every follower that watches its target and has a preference for its condition."""
    tables = TableFolder(spark, data_dir)
    return fanout.fan_out(tables.read(names.ALERTS), load_audience(tables, as_of))


def pending_alerts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """List undelivered alerts as flat rows, for backlogs too large for one JSON array."""
    return pushes.get_pending_alerts(
        *_load_fetch_inputs(TableFolder(spark, data_dir), as_of)
    )


def page_pending_pushes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_AT,
    page_size: int = 50,
    out_dir: str | None = None,
) -> DataFrame:
    """Push undelivered alerts in numbered JSON pages, for transports with a message size limit."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    store.run(
        lambda tx: delivery.push_pending(
            tx, load_audience(tx, now), now, page_size=page_size
        )
    )
    return (
        store.read(names.OUTBOX_PAGES)
        .filter(f"push_ts = {timestamp_literal(now)}")
        .drop("push_ts")
    )


def answer_follower_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: Sequence[tuple[int, int, datetime | None]] = (),
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Process fetch `calls` in order, returning each JSON response and the resulting cursor.

    Each call is a (call number, user subscription id, timestamp) tuple.
    """
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    responses = []
    store.run(lambda tx: setup.rebuild_targets(tx, as_of))
    for call_no, follower_id, now in calls:
        body = store.run(
            partial(delivery.fetch_one, user_subscription_id=follower_id, now=now)
        )
        follower = store.read(names.USER_SUBSCRIPTIONS).filter(
            F.col("id") == follower_id
        )
        cursor = next(iter(follower.toArrow()["pushed_at"].to_pylist()), None)
        responses.append(
            (
                call_no,
                follower_id,
                [alert["alert_id"] for alert in json.loads(body)],
                body,
                cursor,
            )
        )
    push_ddl = "alert_ids array<bigint>, alerts_json string"
    return literal_table(
        spark,
        responses,
        f"call_no int, user_subscription_id bigint, {push_ddl}, pushed_at timestamp",
    )


def fetch_pending_pushes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Push every follower's undelivered alerts as a JSON array, then advance the cursors."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    store.run(
        lambda tx: delivery.push_pending(tx, load_audience(tx, now), now),
        Step.at("fetch", now),
    )
    followers = store.read(names.USER_SUBSCRIPTIONS).withColumnRenamed(
        "id", "user_subscription_id"
    )
    return pushes.with_empty_pushes(
        _read_pushes_at(store, now), followers, ["user_subscription_id"]
    ).selectExpr(
        "user_subscription_id",
        "alert_ids",
        "alerts_json",
        "nvl(push_ts, pushed_at) AS pushed_at",
    )


def recover_missed_pushes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Recover from a listener outage by pushing to followers triggered since their last push."""
    tables = TableFolder(spark, data_dir)
    store = open_seeded_store(tables, out_dir)
    store.run(
        lambda tx: delivery.recover_missed(tx, load_audience(tx, now), now),
        Step.at("recover", now),
    )
    pending_followers = tables.read(names.USER_SUBSCRIPTIONS).filter(
        delivery.NEEDS_FETCH
    )
    return (
        pending_followers.withColumnRenamed("id", "user_subscription_id")
        .join(_read_pushes_at(store, now), "user_subscription_id", "left")
        .selectExpr(
            "user_subscription_id",
            "alerts_triggered_at",
            "nvl(alert_ids, array()) AS alert_ids",
            "nvl(push_ts, pushed_at) AS pushed_at",
        )
    )


def burst_to_pushes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = FEEDS_END_AT,
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge a burst of reports and push JSON to each affected follower in a single commit."""

    def merge_and_push(tx: Transaction) -> DataFrame:
        setup.rebuild_targets(tx, as_of)
        merged = ingest.merge_staged(tx, now)
        return ingest.publish_and_push(tx, merged, ingest.read_audience(tx))

    store = open_seeded_store(
        TableFolder(spark, data_dir), out_dir, only=[*STORED_TABLES, names.STAGING]
    )
    recipients = store.run(merge_and_push).selectExpr("user_subscription_id")
    return pushes.with_empty_pushes(
        _read_pushes_at(store, now), recipients, recipients.columns
    ).selectExpr(
        "user_subscription_id",
        "alert_count",
        "on_count",
        "changed_count",
        "alerts_json",
    )


def mark_triggered_subscriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each follower's trigger timestamp to the latest staged batch whose changes affect it."""
    tables = TableFolder(spark, data_dir)
    affected = materialize(
        _load_affected_listeners(tables, as_of).drop(names.CONDITIONS), "affected"
    )
    store = open_seeded_store(tables, out_dir)
    store.run(lambda tx: ingest.mark_triggered(tx, affected))
    batch_counts = affected.groupBy(F.expr("user_subscription_id AS id")).agg(
        F.expr("count(*) AS n")
    )
    followers = store.read(names.USER_SUBSCRIPTIONS).join(batch_counts, "id", "left")
    return followers.selectExpr("* EXCEPT (n)", "nvl(n, 0) AS affected_batches")


def notification_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish size-limited JSON messages listing the followers affected by each staged batch."""
    tables = TableFolder(spark, data_dir)
    store = open_seeded_store(tables, out_dir)
    store.run(
        lambda tx: ingest.notify_subscribers(
            tx, _load_affected_listeners(tables, as_of)
        ),
        Step(f"notify {data_dir}"),
    )
    messages = store.read(names.ALERT_MESSAGES)
    return messages.selectExpr("sent_at AS batch_ts", "bucket", "id_count", "body")


def parse_alert_notifications(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Decode alert channel messages into one row per listed follower; quarantine malformed messages."""
    decoded = notifications.decode_alert_messages(
        TableFolder(spark, data_dir).read(names.NOTIFICATIONS)
    )
    overwrite_and_read(
        names.quarantine_table("alert_channel"),
        notifications.get_malformed_messages(decoded),
        out_dir,
    )
    return notifications.explode_message_ids(decoded)


def _load_affected_listeners(tables: TableFolder, as_of: datetime) -> DataFrame:
    return fanout.find_affected_listeners(
        load_staged_changes(tables), load_audience(tables, as_of)
    )


def _load_fetch_inputs(
    tables: TableFolder, now: datetime
) -> tuple[DataFrame, DataFrame, fanout.Audience]:
    audience = load_audience(tables, now)
    return (
        pushes.build_fetches_at(audience.listeners(), now),
        current_versions(tables.read(names.ALERTS)),
        audience,
    )


def _read_pushes_at(store: Store, now: datetime) -> DataFrame:
    return store.read(names.OUTBOX).filter(
        f"kind = 'batch' AND push_ts = {timestamp_literal(now)}"
    )

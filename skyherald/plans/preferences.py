"""Batch plans for user preferences and the alerts retracted on mute or replayed on unmute."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyherald.jobs import names, toggles
from skyherald.operators import notifications
from skyherald.operators.pushes import get_toggled_alerts
from skyherald.plans.common import (
    SNAPSHOT_AT,
    load_audience,
    load_preference_events,
    open_seeded_store,
    overwrite_and_read,
)
from skyherald.sources.scratch import materialize
from skyherald.sources.store import Store
from skyherald.sources.tables import TableFolder


def apply_preference_updates(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply the log of on, off and flip requests, and return each preference with its change count."""
    store = _apply_requests_to_store(TableFolder(spark, data_dir), out_dir)
    change_counts = (
        store.read(names.PREFERENCE_EVENTS)
        .groupBy(F.expr("preference_id AS id"))
        .count()
    )
    preferences_with_counts = store.read(names.PREFERENCES).join(
        change_counts, "id", "left"
    )
    return preferences_with_counts.selectExpr(
        "* EXCEPT (last_seq, count)", "nvl(count, 0) AS changes"
    )


def preference_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Emit a change event and a toggle channel message for each request that changes a preference."""
    store = _apply_requests_to_store(TableFolder(spark, data_dir), out_dir)
    return store.read(names.PREFERENCE_EVENTS)


def toggle_alerts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return, as flat rows, the alerts that each mute retracts and each unmute replays."""
    tables = TableFolder(spark, data_dir)
    events = materialize(load_preference_events(tables), "events")
    return get_toggled_alerts(
        events, tables.read(names.ALERTS), load_audience(tables, as_of)
    )


def parse_toggle_notifications(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Decode toggle channel messages into typed events, and quarantine malformed messages."""
    messages = TableFolder(spark, data_dir).read(names.NOTIFICATIONS)
    decoded = notifications.decode_toggle_messages(messages)
    overwrite_and_read(
        names.quarantine_table("toggle_channel"),
        notifications.get_malformed_messages(decoded),
        out_dir,
    )
    return decoded.selectExpr(
        "seq",
        "sent_at",
        "preference_id",
        "user_subscription_id",
        "is_on",
        "IF(is_valid, 'ok', 'rejected') AS status",
    )


def _apply_requests_to_store(tables: TableFolder, out_dir: str | None) -> Store:
    requests = tables.read(names.REQUESTS)
    store = open_seeded_store(tables, out_dir)
    store.run(lambda tx: toggles.apply_requests(tx, requests))
    return store

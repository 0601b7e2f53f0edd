"""Mute and unmute alerts: apply preference requests, then retract or replay the affected alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.jobs import names, receipts
from skyherald.jobs.ingest import read_audience
from skyherald.operators import notifications, preferences, pushes
from skyherald.operators.fanout import Audience
from skyherald.operators.merge import current_versions
from skyherald.sources.store import Transaction

PENDING_EVENTS = "waiting_events"
EFFECTIVE_PREFERENCES = "switches_in_effect"


def apply_requests(tx: Transaction, requests: DataFrame) -> DataFrame:
    """Update preferences, publish each state change to the toggle channel and return the events.

    Requests that were already applied or quarantined are skipped, so replaying a log is idempotent.
    """
    stored = tx.read(names.PREFERENCES)
    requests = receipts.claim_unprocessed_rows(tx, "requests", requests)
    tx.append(
        names.quarantine_table("requests"),
        preferences.get_rejected_requests(requests, stored),
    )
    events = preferences.derive_preference_events(requests, stored)
    events = tx.append(names.PREFERENCE_EVENTS, events).result()
    tx.upsert(names.PREFERENCES, preferences.build_preference_upserts(events), ["id"])
    tx.append(names.TOGGLE_MESSAGES, notifications.build_toggle_messages(events))
    return events


def release_due_events(
    tx: Transaction, requests: DataFrame, cutoff_micros: int
) -> tuple[DataFrame, DataFrame]:
    """Run `apply_requests`, deferring each event until `cutoff_micros` reaches its timestamp.

    Returns the preferences in effect so far and the events that are now due. Stored preferences are
    updated immediately, so the few effective values that differ are kept in a separate override table.
    """
    tx.create(EFFECTIVE_PREFERENCES, "id bigint, is_on boolean")
    overrides = tx.read(EFFECTIVE_PREFERENCES)
    effective = preferences.apply_overrides(tx.read(names.PREFERENCES), overrides)
    events = apply_requests(tx, requests)
    if tx.has(PENDING_EVENTS):
        events = events.union(tx.read(PENDING_EVENTS))
    tx.replace(
        PENDING_EVENTS, events.filter(f"unix_micros(changed_at) > {cutoff_micros}")
    )
    due_events = events.filter(f"unix_micros(changed_at) <= {cutoff_micros}")
    latest_value = F.expr("max_by(is_on, struct(changed_at, seq)) AS is_on")
    affected = effective.join(
        overrides.select("id").union(events.select("preference_id")), "id", "left_semi"
    )
    updated = preferences.apply_overrides(
        affected, due_events.groupBy(F.expr("preference_id AS id")).agg(latest_value)
    )
    join_keys = ["id", "is_on"]
    tx.replace(
        EFFECTIVE_PREFERENCES,
        updated.select(join_keys).join(
            tx.read(names.PREFERENCES), join_keys, "left_anti"
        ),
    )
    return effective, due_events


def push_toggles(
    tx: Transaction,
    toggles: DataFrame,
    audience: Audience,
    versions: DataFrame | None = None,
) -> None:
    """Append the pushes for `toggles` to the outbox. `versions` defaults to the current stored alerts."""
    if versions is None:
        versions = current_versions(tx.read(names.ALERTS))
    tx.append(
        names.OUTBOX,
        pushes.build_toggle_pushes(toggles, versions, audience.around_toggles(toggles)),
    )


def apply_and_push(tx: Transaction, requests: DataFrame) -> None:
    """Run `apply_requests` and write the pushes for each event without waiting for a listener."""
    audience = read_audience(tx)
    push_toggles(tx, apply_requests(tx, requests), audience)


def serve_toggle_messages(tx: Transaction, messages: DataFrame) -> None:
    """Process each toggle message independently, without modifying alerts, preferences or cursors."""
    decoded = notifications.decode_toggle_messages(messages)
    tx.append(
        names.quarantine_table("messages"),
        notifications.get_malformed_messages(decoded),
    )
    toggles = decoded.filter("is_valid").withColumnRenamed("sent_at", "changed_at")
    push_toggles(tx, toggles, read_audience(tx))

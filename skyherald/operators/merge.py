"""Merge staged reports (one per key and batch) into alert state, writing only changes.

A staged report is a *change* if its key is new (an insert, even when off) or its `is_on` differs from
the key's state (a flip, regardless of the report's age). A report that matches the state is a no-op.
An alert's id and target type are immutable, and it keeps its first payload unless `refresh_payload` is set.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from skyherald.functions.literals import timestamp_literal
from skyherald.schemas import ALERT_KEY, columns_of

CHANGE_COLUMNS = [
    "batch_ts",
    "condition_id",
    "target_id",
    "change_type",
    "target_type",
    "is_on",
    "received_at",
    "payload",
]

# A key has at most one row per batch, so the number of batches bounds the size of each window partition.
KEY_HISTORY_WINDOW = "PARTITION BY target_id, condition_id ORDER BY batch_ts"


def classify_single_batch(
    staged_reports: DataFrame,
    alerts: DataFrame,
    merged_at: datetime,
    *,
    refresh_payload: bool = False,
) -> DataFrame:
    """Classify each staged report (one per key) by the effect of merging it at `merged_at`.

    `change_type` is insert, flip or null. `id`, `target_type` and `payload` hold the alert's values, with
    a null id for a new key, and `staged_payload` preserves the report's payload.
    """
    joined = _join_stored_alerts(staged_reports, alerts).selectExpr(
        "*",
        f"{timestamp_literal(merged_at)} AS batch_ts",
        "stored_on AS was_on",
        "payload AS first_payload",
    )
    return _classify_changes(joined, refresh_payload)


def classify_batches(
    staged_reports: DataFrame, alerts: DataFrame, *, refresh_payload: bool = False
) -> DataFrame:
    """Classify multiple batches at once, as if merged in `batch_ts` order. See `classify_single_batch`.

    After any batch, a key's state matches that batch's staged report, so no merge depends on the previous one.
    """
    joined = _join_stored_alerts(staged_reports, alerts).selectExpr(
        "*",
        f"nvl(lag(is_on) OVER ({KEY_HISTORY_WINDOW}), stored_on) AS was_on",
        f"first(payload) OVER ({KEY_HISTORY_WINDOW}) AS first_payload",
    )
    return _classify_changes(joined, refresh_payload)


def extract_changes(classified_reports: DataFrame) -> DataFrame:
    """Return the reports classified as inserts or flips, with the alert's `id` if it has one."""
    return classified_reports.filter("change_type IS NOT NULL").selectExpr(
        "id", *CHANGE_COLUMNS
    )


def link_changes(changes: DataFrame) -> DataFrame:
    """Add `is_first`, marking each key's first change, and `superseded_at`, the time of its next change or null."""
    return changes.selectExpr(
        "*",
        f"lag(batch_ts) OVER ({KEY_HISTORY_WINDOW}) IS NULL AS is_first",
        f"lead(batch_ts) OVER ({KEY_HISTORY_WINDOW}) AS superseded_at",
    )


def link_single_batch_changes(changes: DataFrame) -> DataFrame:
    """Add the `link_changes` columns for a single batch, which needs no sorting."""
    return changes.selectExpr(
        "*", "true AS is_first", "timestamp(NULL) AS superseded_at"
    )


def build_alert_upserts(linked_changes: DataFrame) -> DataFrame:
    """Build the alert rows to upsert from each key's latest change in the output of `link_changes`."""
    return _to_alert_rows(linked_changes.filter("superseded_at IS NULL"))


def apply_changes(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the full alerts table with `changes` applied."""
    columns = columns_of("alerts")
    upserts = build_alert_upserts(link_changes(changes)).selectExpr(
        *ALERT_KEY, "struct(*) AS changed"
    )
    merged = alerts.join(upserts, ALERT_KEY, "full")
    return merged.selectExpr(
        *(f"nvl(changed.{column}, {column}) AS {column}" for column in columns)
    )


def current_versions(alerts: DataFrame) -> DataFrame:
    """Return alerts as versions with an unbounded validity interval."""
    return alerts.selectExpr(
        "*", "timestamp(NULL) AS valid_from", "timestamp(NULL) AS valid_to"
    )


def build_version_history(alerts: DataFrame, linked_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of `alerts` from the output of `link_changes`.

    A version is valid from the batch at `valid_from` until the batch at `valid_to`; null means unbounded.
    """
    first_changes = linked_changes.filter("is_first").selectExpr(
        *ALERT_KEY, "batch_ts AS valid_to"
    )
    stored_versions = alerts.selectExpr("*", "timestamp(NULL) AS valid_from")
    new_versions = _to_alert_rows(
        linked_changes, "batch_ts AS valid_from", "superseded_at AS valid_to"
    )
    return new_versions.unionByName(
        stored_versions.join(first_changes, ALERT_KEY, "left")
    )


def _to_alert_rows(changes: DataFrame, *extra_columns: str) -> DataFrame:
    columns = [
        "batch_ts AS updated_at" if c == "updated_at" else c
        for c in columns_of("alerts")
    ]
    return changes.selectExpr(*columns, *extra_columns)


def _join_stored_alerts(staged_reports: DataFrame, alerts: DataFrame) -> DataFrame:
    stored_alerts = alerts.selectExpr(
        *ALERT_KEY,
        "id",
        "is_on AS stored_on",
        "target_type AS stored_type",
        "payload AS stored_payload",
        "received_at AS stored_received_at",
    )
    return staged_reports.join(stored_alerts, ALERT_KEY, "left")


def _classify_changes(joined: DataFrame, refresh_payload: bool) -> DataFrame:
    return joined.selectExpr(
        "* EXCEPT (target_type, payload, first_payload, stored_on, stored_type, stored_payload)",
        "CASE WHEN was_on IS NULL THEN 'insert' WHEN was_on != is_on THEN 'flip' END AS change_type",
        "nvl(stored_type, target_type) AS target_type",
        "payload AS staged_payload",
        (
            "payload"
            if refresh_payload
            else "nvl(stored_payload, first_payload) AS payload"
        ),
    )

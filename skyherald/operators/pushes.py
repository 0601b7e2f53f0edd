"""Build pushes: the JSON arrays of alerts sent to user subscriptions.

A *fetch* is a listener's read from a `cursor` at time `push_ts`. A *toggle* is a mute or an unmute. Both
are co-partitioned with the alerts of their subscription, so the recipient-alert pairs, by far the
largest relation, are joined and aggregated into arrays within a task and never shuffled.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.json_text import json_array, json_object
from skyherald.functions.literals import timestamp_literal
from skyherald.operators.fanout import CURSOR_EXPR, TOPIC_KEY, Audience
from skyherald.operators.sequences import Sequences, last_non_null
from skyherald.operators.shards import (
    SHARD,
    pair,
    join_copartitioned,
    shard_by_lag,
    shard_evenly,
)

# The JSON keys of an alert in a push, in output order.
PUSH_KEYS = (
    "alert_id",
    "condition_id",
    "target_id",
    "target_type",
    "is_on",
    "payload",
    "updated_at",
)
TOGGLE_KEYS = (*(key for key in PUSH_KEYS if key != "is_on"), "switched_on AS is_on")

_FETCH_KEY = ["user_subscription_id", "push_ts", "subscription_id", SHARD]
_SORTED_ALERTS_AGG = "sort_array(collect_list(struct(alert_id, json))) AS sent"
_PUSH_CONTENT = (
    "sent.alert_id AS alert_ids",
    f"{json_array('sent.json')} AS alerts_json",
)

_IS_PENDING = """updated_at > cursor AND nvl(valid_from <= push_ts, true) AND nvl(valid_to > push_ts, true)
    AND array_contains(conditions, condition_id)"""

# A toggle takes effect before a batch with the same timestamp.
_IS_VISIBLE_TO_TOGGLE = (
    "nvl(valid_from < push_ts, true) AND nvl(valid_to >= push_ts, true)"
)


def build_fetches_at(listeners: DataFrame, now: datetime) -> DataFrame:
    """Build one fetch per listener at `now`, starting from its stored cursor."""
    return listeners.selectExpr(
        "*", f"{timestamp_literal(now)} AS push_ts", f"{CURSOR_EXPR} AS cursor"
    )


def with_previous_batch(affected: DataFrame) -> DataFrame:
    """Add `previous_ts`, the time of the previous batch that affected each listener, if the column is missing."""
    if "previous_ts" in affected.columns:
        return affected
    window_spec = "PARTITION BY user_subscription_id ORDER BY batch_ts"
    return affected.selectExpr(
        "*", f"lag(batch_ts) OVER ({window_spec}) AS previous_ts"
    )


def build_batch_fetches(
    affected: DataFrame, versions: DataFrame, audience: Audience
) -> DataFrame:
    """Build one fetch per batch and affected listener, each resuming from the cursor left by the previous fetch.

    A fetch after the stored cursor always finds the change that triggered it, as does every later
    fetch, so their cursors are known in advance. Only a fetch at or before the stored cursor, which
    requires clock skew, has to be evaluated to determine whether it moves the cursor.
    """
    fetches = with_previous_batch(affected).selectExpr(
        "*", "batch_ts AS push_ts", f"{CURSOR_EXPR} AS cursor"
    )
    cursor_has_moved = "previous_ts > cursor"
    early_fetches = fetches.filter("push_ts <= cursor")
    if not early_fetches.isEmpty():
        early_pushes = build_fetch_pushes(early_fetches, versions, audience).groupBy(
            "user_subscription_id"
        )
        fetches = fetches.join(
            early_pushes.agg(F.expr("min(push_ts) AS moved_at")),
            "user_subscription_id",
            "left",
        )
        cursor_has_moved += " OR previous_ts >= moved_at"
    return fetches.withColumn(
        "cursor", F.expr(f"IF({cursor_has_moved}, previous_ts, cursor)")
    )


def build_request_fetches(requests: DataFrame, listeners: DataFrame) -> DataFrame:
    """One fetch per request (user_subscription_id, push_ts) that starts where the last one ended."""
    sequences = Sequences.of(requests, ["user_subscription_id"], ["push_ts"])
    return (
        sequences.look_back(previous_ts=last_non_null("push_ts"))
        .result()
        .join(listeners, "user_subscription_id")
        .selectExpr("*", f"greatest({CURSOR_EXPR}, previous_ts) AS cursor")
        .filter("push_ts > cursor")
    )


def get_pending_alerts(
    fetches: DataFrame, versions: DataFrame, audience: Audience
) -> DataFrame:
    """Return one row per fetch and unmuted alert that changed after its cursor, including cleared alerts."""
    sharded_fetches, replicated_alerts = shard_by_lag(
        fetches, audience.watched(versions), audience.targets
    )
    pending = pair(sharded_fetches, replicated_alerts, ["subscription_id"]).filter(
        _IS_PENDING
    )
    return pending.selectExpr("user_subscription_id", *PUSH_KEYS)


def build_fetch_pushes(
    fetches: DataFrame,
    versions: DataFrame,
    audience: Audience,
    *,
    up_to_fetch: bool = False,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Build one outbox row for each fetch that has pending alerts (see `get_pending_alerts`).

    `up_to_fetch` excludes alerts with a timestamp later than the fetch. For `crowded`, see `shard_by_lag`.
    """
    pending = _join_pending_alerts(fetches, versions, audience, crowded)
    return _aggregate_outbox_rows(
        pending.filter("updated_at <= push_ts") if up_to_fetch else pending,
        _FETCH_KEY,
        sent_as_on="is_on",
        cause=["'batch' AS kind", "0L AS seq", "bigint(NULL) AS preference_id"],
        switch="boolean(NULL)",
    )


def build_paged_pushes(
    fetches: DataFrame, versions: DataFrame, audience: Audience, page_size: int
) -> DataFrame:
    """Paginate each fetch's pending alerts into JSON arrays of at most `page_size` alerts, by ascending id.

    Unlike a full push, a page has a bounded size no matter how far its user subscription lags.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one alert")
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(_FETCH_KEY)} ORDER BY alert_id)"
    )
    return (
        _join_pending_alerts(fetches, versions, audience)
        .selectExpr("*", f"({row_number_expr} - 1) DIV {page_size} + 1 AS page")
        .groupBy(*_FETCH_KEY, "page")
        .agg(F.expr(_SORTED_ALERTS_AGG))
        .selectExpr("push_ts", "user_subscription_id", "page", *_PUSH_CONTENT)
    )


def get_toggled_alerts(
    toggles: DataFrame, alerts: DataFrame, audience: Audience
) -> DataFrame:
    """Return one row per toggle and alert that it retracts or replays, with the toggle's `is_on`."""
    pairs = pair(*_shard_toggles(toggles, alerts, audience), TOPIC_KEY)
    return pairs.selectExpr(
        "seq", "preference_id", "user_subscription_id", *TOGGLE_KEYS
    )


def build_toggle_pushes(
    toggles: DataFrame, versions: DataFrame, audience: Audience
) -> DataFrame:
    """The non-empty pushes for toggles (seq, preference_id, user_subscription_id, is_on, changed_at).

    Each lists the alerts that are on for its preference: as off after a mute, so that the client
    drops them, and as on after an unmute. Cursors play no part.
    """
    pairs = (
        join_copartitioned(*_shard_toggles(toggles, versions, audience), TOPIC_KEY)
        .filter(_IS_VISIBLE_TO_TOGGLE)
        .selectExpr("*", f"{json_object(TOGGLE_KEYS)} AS json")
    )
    return _aggregate_outbox_rows(
        pairs,
        [
            "seq",
            *TOPIC_KEY,
            SHARD,
            "user_subscription_id",
            "push_ts",
            "preference_id",
            "switched_on",
        ],
        sent_as_on="switched_on",
        cause=["'toggle' AS kind", "seq", "preference_id"],
        switch="switched_on",
    )


def advance_cursors(user_subscriptions: DataFrame, pushes: DataFrame) -> DataFrame:
    """Return the user subscriptions that received a push, with `pushed_at` set to their latest push time."""
    latest_pushes = pushes.groupBy(F.expr("user_subscription_id AS id")).agg(
        F.expr("max(push_ts) AS push_ts")
    )
    return user_subscriptions.join(latest_pushes, "id").selectExpr(
        "id",
        "user_id",
        "subscription_id",
        "push_ts AS pushed_at",
        "alerts_triggered_at",
    )


def mark_triggered_and_pushed(affected: DataFrame, pushes: DataFrame) -> DataFrame:
    """Combine `fanout.mark_triggered` and `advance_cursors` in one shuffle, for pushes to `affected` listeners."""
    return (
        affected.unionByName(
            pushes.selectExpr("user_subscription_id", "push_ts"),
            allowMissingColumns=True,
        )
        .groupBy(F.expr("user_subscription_id AS id"))
        .agg(
            F.expr("max(user_id) AS user_id"),
            F.expr("max(subscription_id) AS subscription_id"),
            F.expr("nvl(max(push_ts), max(pushed_at)) AS pushed_at"),
            F.expr("max(batch_ts) AS alerts_triggered_at"),
        )
    )


def with_empty_pushes(
    pushes: DataFrame, requests: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Append an empty push for each request that has none, without shuffling the JSON in `pushes`."""
    empty_pushes = requests.join(pushes, list(join_keys), "left_anti").selectExpr(
        "*",
        *(f"0L AS {column}" for column in ("alert_count", "on_count", "changed_count")),
        "CAST(array() AS array<bigint>) AS alert_ids",
        "'[]' AS alerts_json",
    )
    return pushes.unionByName(empty_pushes, allowMissingColumns=True)


def _shard_toggles(
    toggles: DataFrame, alerts: DataFrame, audience: Audience
) -> tuple[DataFrame, DataFrame]:
    """Return the toggles of known preferences and the active alerts, both with their topic and shard."""
    toggles_with_topic = audience.with_topic(
        toggles.selectExpr(
            "seq",
            "preference_id",
            "user_subscription_id",
            "is_on AS switched_on",
            "changed_at AS push_ts",
        )
    )
    return shard_evenly(
        toggles_with_topic,
        audience.watched(alerts.filter("is_on")),
        audience.targets,
        "seq",
    )


def _join_pending_alerts(
    fetches: DataFrame,
    versions: DataFrame,
    audience: Audience,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Join fetches to pending alerts for grouping by `_FETCH_KEY`. Alerts are serialized to `json` before the join."""
    sharded_fetches, replicated_alerts = shard_by_lag(
        fetches, audience.watched(versions), audience.targets, crowded
    )
    serialized_alerts = replicated_alerts.selectExpr(
        "*", f"{json_object(PUSH_KEYS)} AS json"
    )
    return join_copartitioned(
        sharded_fetches, serialized_alerts, ["subscription_id"]
    ).filter(_IS_PENDING)


def _aggregate_outbox_rows(
    pairs: DataFrame,
    group_keys: Sequence[str],
    *,
    sent_as_on: str,
    cause: Sequence[str],
    switch: str,
) -> DataFrame:
    """Aggregate recipient-alert pairs into one outbox row per group, with alerts in ascending id order."""
    aggregated = pairs.groupBy(*group_keys).agg(
        F.expr(_SORTED_ALERTS_AGG),
        F.expr("count(*) AS alert_count"),
        F.expr(f"count_if({sent_as_on}) AS on_count"),
        F.expr("count_if(valid_from = push_ts) AS changed_count"),
        F.expr("min(updated_at) AS oldest_updated_at"),
    )
    return aggregated.selectExpr(
        "push_ts",
        "user_subscription_id",
        *cause,
        f"{switch} AS is_on",
        "alert_count",
        "on_count",
        "changed_count",
        "oldest_updated_at",
        *_PUSH_CONTENT,
    )

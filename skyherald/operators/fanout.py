"""Fan out alerts to their recipients.

An alert *matches* a user subscription (a follower) if its subscription watches the alert's target and
it has a preference for the alert's condition. Both sides are reduced to (subscription, condition) first,
so only the final join multiplies rows, and callers that only need counts can skip that join.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.literals import timestamp_literal
from skyherald.operators.broadcasts import (
    is_large,
    is_sparse_batch,
    materialize_and_broadcast_if_small,
)
from skyherald.operators.sequences import Sequences, last_non_null, slices_needed
from skyherald.operators.shards import pair, shard_evenly
from skyherald.schemas import TARGET_KEY
from skyherald.sources.scratch import materialize

TOPIC_KEY = ["subscription_id", "condition_id"]

# Default cursor for a user subscription that has never received a push.
NEVER_PUSHED = datetime(2000, 1, 1, tzinfo=UTC)
CURSOR_EXPR = f"nvl(pushed_at, {timestamp_literal(NEVER_PUSHED)})"

# Maximum number of preference events stored inline in a follower's row when joining it to batches.
MAX_INLINE_EVENTS = 64


@dataclass(frozen=True)
class Audience:
    """Subscription targets, their followers, and each follower's condition preferences."""

    targets: DataFrame
    user_subscriptions: DataFrame
    preferences: DataFrame

    def watched(self, alerts: DataFrame, how: str = "inner") -> DataFrame:
        """Join alerts or changes to the subscriptions watching their targets, renaming `id` to `alert_id`."""
        return alerts.withColumnRenamed("id", "alert_id").join(
            self.targets, TARGET_KEY, how
        )

    def followers(self) -> DataFrame:
        """The user subscriptions, their id as `user_subscription_id`."""
        return self.user_subscriptions.withColumnRenamed("id", "user_subscription_id")

    def switches(self) -> DataFrame:
        """Join each preference (preference_id, condition_id, is_listening) to its follower."""
        preferences = self.preferences.selectExpr(
            "id AS preference_id",
            "user_subscription_id",
            "condition_id",
            "is_on AS is_listening",
        )
        return preferences.join(self.followers(), "user_subscription_id")

    def with_topic(self, rows: DataFrame) -> DataFrame:
        """Return `rows` with a known `preference_id`, plus the topic key. Only those preferences are joined to followers."""
        preferences = self.preferences.selectExpr(
            "id AS preference_id", "user_subscription_id AS owner", "condition_id"
        )
        owners = self.user_subscriptions.selectExpr("id AS owner", "subscription_id")
        return (
            rows.join(preferences, "preference_id")
            .join(owners, "owner")
            .select(*rows.columns, *TOPIC_KEY)
        )

    def listeners(self) -> DataFrame:
        """Return each follower with an array of its enabled `conditions`."""
        enabled_conditions = (
            self.preferences.filter("is_on")
            .groupBy("user_subscription_id")
            .agg(F.expr("collect_list(condition_id) AS enabled"))
        )
        listeners = self.followers().join(
            enabled_conditions, "user_subscription_id", "left"
        )
        return listeners.selectExpr(
            "* EXCEPT (enabled)", "nvl(enabled, array()) AS conditions"
        )

    def past_oldest_cursor(
        self, alerts: DataFrame, batches: DataFrame | None = None
    ) -> DataFrame:
        """Return a superset of the pending `alerts`, pruning the scan by the oldest cursor if the table is large.

        When `batches` are pushed sequentially, any `batch_ts` can become a cursor, even if it precedes all stored ones.
        """
        if not is_large(alerts):
            return alerts
        cursors = self.user_subscriptions.selectExpr(f"{CURSOR_EXPR} AS cursor")
        if batches is not None:
            cursors = cursors.union(batches.select("batch_ts"))
        min_cursor_micros = cursors.selectExpr(
            "nvl(unix_micros(min(cursor)), 0)"
        ).first()[0]
        return alerts.filter(f"updated_at > timestamp_micros({min_cursor_micros})")

    def around_changes(self, changes: DataFrame) -> Self:
        """Filter a large audience to the subset affected by a small batch of `changes`; otherwise return it unchanged.

        The subset is extracted by scans and materialized, so its size is known and downstream joins
        avoid shuffling any large table.
        """
        if not self._dwarfs(changes):
            return self
        matched_targets = _materialize_subset(
            self.targets, changes.selectExpr(*TARGET_KEY)
        )
        return self._with_followers(matched_targets.selectExpr("subscription_id"))

    def around_toggles(self, toggles: DataFrame) -> Self:
        """Like `around_changes`, for rows that reference a `preference_id`."""
        if not self._dwarfs(toggles):
            return self
        toggled_preferences = _materialize_subset(
            self.preferences, toggles.selectExpr("preference_id AS id")
        )
        return self._with_followers(
            toggled_preferences.selectExpr("user_subscription_id AS id")
        )

    def around_requests(self, requests: DataFrame) -> Self:
        """`around_changes` for rows that name a `user_subscription_id`."""
        if not self._dwarfs(requests):
            return self
        return self._with_followers(requests.selectExpr("user_subscription_id AS id"))

    def around_follower(self, user_subscription_id: int) -> Self:
        """Filter the audience to one follower, using predicates that are pushed down to the scans."""
        follower = self.user_subscriptions.filter(F.col("id") == user_subscription_id)
        subscription_ids = [
            row.subscription_id for row in follower.select("subscription_id").take(1)
        ]
        return replace(
            self,
            targets=self.targets.filter(
                F.col("subscription_id").isin(subscription_ids)
            ),
            user_subscriptions=follower,
            preferences=self.preferences.filter(
                F.col("user_subscription_id") == user_subscription_id
            ),
        )

    def around_filter(self, where: str) -> Self:
        """Filter the audience to the followers matching the SQL predicate `where`."""
        return self._with_followers(
            self.followers().filter(where).selectExpr("user_subscription_id AS id")
        )

    def _dwarfs(self, batch: DataFrame) -> bool:
        return is_sparse_batch(
            batch, self.targets, self.user_subscriptions, self.preferences
        )

    def _with_followers(self, keys: DataFrame) -> Self:
        followers = _materialize_subset(self.user_subscriptions, keys)
        return replace(
            self,
            targets=_materialize_subset(
                self.targets, followers.selectExpr("subscription_id")
            ),
            user_subscriptions=followers,
            preferences=_materialize_subset(
                self.preferences, followers.selectExpr("id AS user_subscription_id")
            ),
        )


def fan_out(alerts: DataFrame, audience: Audience) -> DataFrame:
    """Return one row per alert and matching user subscription, including muted ones."""
    followers, watched_alerts = shard_evenly(
        audience.followers(),
        audience.watched(alerts),
        audience.targets,
        "user_subscription_id",
    )
    preferences = replace(audience, user_subscriptions=followers).switches()
    return pair(preferences, watched_alerts, TOPIC_KEY).selectExpr(
        "alert_id",
        "condition_id",
        "target_id",
        "is_on",
        "payload",
        "updated_at",
        "user_subscription_id",
        "preference_id AS user_subscription_condition_id",
        "target_type",
        "pushed_at",
        "is_listening AS usc_is_on",
    )


def find_affected_listeners(
    changes: DataFrame, audience: Audience, events: DataFrame | None = None
) -> DataFrame:
    """Return one row per listener and `batch_ts` in which a change matches an enabled preference.

    If preference `events` are provided, each batch uses the preference state as of its timestamp.
    """
    changes_by_batch = (
        audience.watched(changes)
        .groupBy("subscription_id", "batch_ts")
        .agg(F.expr("collect_set(condition_id) AS changed_conditions"))
    )
    if events is None:
        candidates = audience.listeners().join(changes_by_batch, "subscription_id")
    else:
        candidates = _apply_preference_events(
            audience.listeners(), changes_by_batch, events
        )
    affected_listeners = candidates.filter(
        "arrays_overlap(conditions, changed_conditions)"
    )
    return affected_listeners.drop("changed_conditions")


def mark_triggered(affected_listeners: DataFrame) -> DataFrame:
    """The user_subscriptions rows of the affected, stamped with the last batch that affects them."""
    grouped = affected_listeners.groupBy(
        F.expr("user_subscription_id AS id"), "user_id", "subscription_id", "pushed_at"
    )
    return grouped.agg(F.expr("max(batch_ts) AS alerts_triggered_at"))


def _materialize_subset(table: DataFrame, keys: DataFrame) -> DataFrame:
    return materialize(table.join(keys, keys.columns, "left_semi"), "audience")


def _apply_preference_events(
    listeners: DataFrame, batches: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per listener and batch of its subscription, with the `conditions` enabled as of that batch."""
    events = events.filter("condition_id IS NOT NULL AND is_on IS NOT NULL")
    hot_keys = materialize_and_broadcast_if_small(
        events.groupBy("user_subscription_id")
        .count()
        .filter(f"count > {MAX_INLINE_EVENTS}")
    )
    if hot_keys.isEmpty():
        return _replay_events(listeners, batches, events)
    inline_events, hot_key_events = (
        events.join(hot_keys, "user_subscription_id", how)
        for how in ("left_anti", "left_semi")
    )
    batches = materialize(batches, "touched")
    return _join_events_as_of(
        _replay_events(listeners, batches, inline_events), hot_key_events
    )


def _replay_events(
    listeners: DataFrame, batches: DataFrame, events: DataFrame
) -> DataFrame:
    """Replay each follower's events from a small inline array per batch, to avoid shuffling (batch, event) pairs."""
    events_by_follower = events.groupBy("user_subscription_id").agg(
        F.expr(
            "sort_array(collect_list(struct(changed_at, seq, condition_id, is_on))) AS events"
        )
    )
    replay_expr = """aggregate(events, conditions, (enabled, event) -> CASE
        WHEN event.changed_at > batch_ts THEN enabled
        WHEN event.is_on THEN array_append(array_remove(enabled, event.condition_id), event.condition_id)
        ELSE array_remove(enabled, event.condition_id) END)"""
    candidates = listeners.join(
        events_by_follower, "user_subscription_id", "left"
    ).join(batches, "subscription_id")
    return candidates.selectExpr(
        "* EXCEPT (conditions, events)",
        f"coalesce({replay_expr}, conditions) AS conditions",
    )


def _join_events_as_of(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join each batch to only the latest event of each preference that has events."""
    batch_key = ["user_subscription_id", "batch_ts"]
    preference_key = ["user_subscription_id", "condition_id"]
    lookups = candidates.select(*batch_key).join(
        events.select(preference_key).distinct(), "user_subscription_id"
    )
    timeline = events.selectExpr(
        *preference_key, "changed_at AS batch_ts", "false AS is_batch", "seq", "is_on"
    ).union(lookups.selectExpr(*preference_key, "batch_ts", "true", "0L", "NULL"))
    overrides = (
        Sequences.of(
            timeline,
            preference_key,
            ["batch_ts", "is_batch", "seq"],
            slices_needed(events, preference_key),
        )
        .look_back(was_on=last_non_null("is_on"))
        .result()
        .filter("is_batch")
        .groupBy(*batch_key)
        .agg(
            F.expr("collect_list(condition_id) FILTER (WHERE was_on) AS unmuted"),
            F.expr("collect_list(condition_id) FILTER (WHERE NOT was_on) AS muted"),
        )
    )
    return candidates.join(
        materialize_and_broadcast_if_small(overrides), batch_key, "left"
    ).selectExpr(
        "* EXCEPT (conditions, muted, unmuted)",
        "nvl(array_union(array_except(conditions, muted), unmuted), conditions) AS conditions",
    )

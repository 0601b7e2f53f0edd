"""Reports on alert recipients, computed without building the full fan-out.

Where possible, alerts and preferences are pre-aggregated by topic (a subscription and condition pair)
before they are joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.operators.fanout import CURSOR_EXPR, TOPIC_KEY, Audience
from skyherald.operators.sequences import Sequences, lowest, running_sum
from skyherald.operators.shards import pair, shard_evenly
from skyherald.sources.scratch import materialize


def alert_reach(alerts: DataFrame, audience: Audience) -> DataFrame:
    """Count fan-out rows, followers reached and unmuted followers for each active alert."""
    topic_counts = (
        audience.switches()
        .groupBy(*TOPIC_KEY)
        .agg(
            F.expr("count(*) AS fanout_rows"),
            F.expr("count(DISTINCT user_subscription_id) AS reached"),
            F.expr("count_if(is_listening) AS listening"),
        )
    )
    sum_exprs = [
        F.expr(f"nvl(sum({n}), 0) AS {n}")
        for n in ("fanout_rows", "reached", "listening")
    ]
    return (
        audience.watched(alerts.filter("is_on"), "left")
        .join(topic_counts, TOPIC_KEY, "left")
        .groupBy("alert_id", "condition_id", "target_type", "target_id")
        .agg(*sum_exprs)
    )


def compute_subscriber_backlogs(alerts: DataFrame, audience: Audience) -> DataFrame:
    """Return the pending alert count, payload bytes and oldest update time for each lagging follower.

    Each topic's alerts and cursors are sorted from newest to oldest, so a cursor's backlog is the
    running total of the alerts that precede it.
    """
    updates = (
        audience.watched(alerts)
        .groupBy(*TOPIC_KEY, "updated_at")
        .agg(
            F.expr("count(*) AS alerts"), F.expr("sum(octet_length(payload)) AS bytes")
        )
        .selectExpr("*", "-unix_micros(updated_at) AS age", "true AS is_alert")
    )
    cursors = (
        audience.switches()
        .filter("is_listening")
        .selectExpr(
            *TOPIC_KEY,
            "user_subscription_id",
            f"-unix_micros({CURSOR_EXPR}) AS age",
            "false AS is_alert",
        )
    )
    timeline = materialize(
        updates.unionByName(cursors, allowMissingColumns=True), "backlog"
    )
    return (
        Sequences.of(timeline, TOPIC_KEY, ["age", "is_alert", "user_subscription_id"])
        .look_back(
            ahead=running_sum("alerts"),
            bytes_ahead=running_sum("bytes"),
            oldest=lowest("updated_at"),
        )
        .result()
        .filter("NOT is_alert AND ahead > 0")
        .groupBy("subscription_id", "user_subscription_id")
        .agg(
            F.expr("sum(ahead) AS pending_rows"),
            F.expr("sum(bytes_ahead) AS payload_bytes"),
            F.expr("min(oldest) AS oldest_updated_at"),
        )
    )


def delivery_backlog(
    alerts: DataFrame, audience: Audience, subscriptions: DataFrame
) -> DataFrame:
    """Return follower counts and delivery backlog metrics for each subscription."""
    per_subscription = (
        audience.followers()
        .unionByName(
            compute_subscriber_backlogs(alerts, audience), allowMissingColumns=True
        )
        .groupBy("subscription_id")
        .agg(
            F.expr("count(user_id) AS followers"),
            F.expr("count(user_id) - count(pushed_at) AS never_pushed"),
            F.expr("count(pending_rows) AS followers_behind"),
            F.expr("sum(pending_rows) AS pending_rows"),
            F.expr("max(pending_rows) AS largest_backlog"),
            F.expr("sum(payload_bytes) AS payload_bytes"),
            F.expr("min(oldest_updated_at) AS oldest_updated_at"),
        )
    )
    subscription_ids = subscriptions.selectExpr("id AS subscription_id")
    return subscription_ids.join(per_subscription, "subscription_id", "left").fillna(0)


def build_user_digests(
    alerts: DataFrame, audience: Audience, conditions: DataFrame, top: int
) -> DataFrame:
    """Count each user's distinct active, unmuted alerts and list the `top` most urgent.

    Users are joined only to each topic's `top` alerts and alert count. Overlap between a user's
    subscriptions is computed once per distinct subscription set, however many users share that set.
    """
    severities = conditions.selectExpr("id AS condition_id", "severity")
    subscription_counts = audience.targets.groupBy("target_id", "target_type").count()
    active_alerts = materialize(
        audience.watched(alerts.filter("is_on").join(severities, "condition_id"))
        .join(subscription_counts, ["target_id", "target_type"])
        .selectExpr(
            *TOPIC_KEY, "alert_id", "severity", "updated_at", "count > 1 AS is_shared"
        ),
        "raised",
    )
    per_topic = active_alerts.groupBy(*TOPIC_KEY).agg(
        F.expr("count(*) AS raised"), F.expr("bool_or(is_shared) AS shares")
    )
    unmuted = (
        audience.switches()
        .filter("is_listening")
        .select(*TOPIC_KEY, "user_id", "user_subscription_id")
    )
    user_topics = materialize(unmuted.join(per_topic, TOPIC_KEY), "listening")

    urgency_order = "severity DESC, updated_at DESC, alert_id"
    top_alerts = _ranked(
        active_alerts, "subscription_id, condition_id", urgency_order, top
    )
    candidates = (
        user_topics.join(top_alerts, TOPIC_KEY)
        .select("user_id", "alert_id", "severity", "updated_at")
        .distinct()
    )
    counts = (
        user_topics.groupBy("user_id")
        .agg(
            F.expr("sum(raised) AS raised"),
            F.expr("count(DISTINCT user_subscription_id) AS subscription_count"),
        )
        .join(
            _count_duplicate_alerts(
                user_topics.filter("shares"),
                active_alerts.filter("is_shared"),
                audience,
            ),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id", "raised - nvl(repeats, 0) AS alert_count", "subscription_count"
        )
    )
    most_urgent = (
        _ranked(candidates, "user_id", urgency_order, top)
        .groupBy("user_id")
        .agg(
            F.expr("max(severity) AS max_severity"),
            F.expr(
                "sort_array(collect_list(struct(place, alert_id))).alert_id AS top_alert_ids"
            ),
        )
    )
    return counts.join(most_urgent, "user_id")


def compute_mute_rates(
    preferences: DataFrame, events: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Count muted preferences per condition before and after `events`, with the final mute rate."""
    initial_counts = preferences.groupBy("condition_id").agg(
        F.expr("count(*) AS preferences"), F.expr("count_if(NOT is_on) AS muted_before")
    )
    toggle_counts = events.groupBy("condition_id").agg(
        F.expr("count_if(NOT is_on) AS mutes"), F.expr("count_if(is_on) AS unmutes")
    )
    return (
        conditions.selectExpr("id AS condition_id", "severity")
        .join(initial_counts, "condition_id", "left")
        .join(toggle_counts, "condition_id", "left")
        .fillna(0)
        .selectExpr("*", "muted_before + mutes - unmutes AS muted_after")
        .selectExpr("*", "try_divide(muted_after, preferences) AS muted_share")
    )


def _count_duplicate_alerts(
    user_topics: DataFrame, shared_alerts: DataFrame, audience: Audience
) -> DataFrame:
    """Count each user's duplicate `shared_alerts`, using one representative user per subscription set."""
    user_key = ["user_id", "condition_id"]
    signature_key = ["condition_id", "signature"]
    signature_expr = "struct(count(*) AS size, bit_xor(xxhash64(subscription_id)), sum(hash(subscription_id)))"
    signatures = (
        user_topics.groupBy(user_key)
        .agg(F.expr(f"{signature_expr} AS signature"))
        .filter("signature.size > 1")
    )
    representatives = (
        signatures.groupBy(signature_key)
        .agg(F.expr("min(user_id) AS user_id"))
        .join(user_topics, user_key)
    )
    duplicate_counts = (
        pair(
            *shard_evenly(representatives, shared_alerts, audience.targets, "user_id"),
            TOPIC_KEY,
        )
        .groupBy(signature_key)
        .agg(F.expr("count(*) - count(DISTINCT alert_id) AS repeats"))
    )
    return (
        signatures.join(duplicate_counts, signature_key)
        .groupBy("user_id")
        .agg(F.expr("sum(repeats) AS repeats"))
    )


def _ranked(rows: DataFrame, partition_keys: str, order: str, top: int) -> DataFrame:
    """Return the first `top` rows per key. Spark applies the limit in each task before the shuffle."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY {order}) AS place"
    )
    return rows.selectExpr("*", rank_expr).filter(f"place <= {top}")

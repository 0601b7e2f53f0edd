"""Build, decode and coalesce messages on the alert and toggle channels."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.json_text import json_object, parse_strict_object
from skyherald.functions.times import window_start
from skyherald.schemas import ALERT_CHANNEL, TOGGLE_CHANNEL, columns_of

IDS_PER_MESSAGE = 1000
FLUSH_INTERVAL = timedelta(milliseconds=100)

_REQUEST_KEY = ["window_start", "user_subscription_id"]


def build_alert_messages(
    affected: DataFrame, ids_per_message: int = IDS_PER_MESSAGE
) -> DataFrame:
    """Build messages listing the affected user subscriptions, one per batch and id range."""
    bucket_expr = f"""user_subscription_id DIV {ids_per_message}
        - int(user_subscription_id % {ids_per_message} < 0)"""
    return (
        affected.groupBy("batch_ts", F.expr(f"{bucket_expr} AS bucket"))
        .agg(
            F.expr(
                "sort_array(collect_set(user_subscription_id)) AS user_subscription_ids"
            )
        )
        .selectExpr(
            "xxhash64(batch_ts, bucket) AS seq",
            f"'{ALERT_CHANNEL}' AS channel",
            f"{json_object(['user_subscription_ids'])} AS body",
            "batch_ts AS sent_at",
            "bucket",
            "bigint(size(user_subscription_ids)) AS id_count",
        )
    )


def build_toggle_messages(events: DataFrame) -> DataFrame:
    """Build one message per preference event."""
    return events.selectExpr(
        "seq",
        f"'{TOGGLE_CHANNEL}' AS channel",
        f"{json_object(['preference_id AS id', 'is_on', 'user_subscription_id'])} AS body",
        "changed_at AS sent_at",
    )


def decode_alert_messages(notifications: DataFrame) -> DataFrame:
    """Decode alert channel messages, adding `is_valid` and their user subscription `ids`."""
    decoded = _decode(
        notifications, ALERT_CHANNEL, "user_subscription_ids array<bigint>"
    )
    has_null_id = "nvl(exists(content.user_subscription_ids, id -> id IS NULL), false)"
    return decoded.selectExpr(
        "* EXCEPT (content)",
        "content.user_subscription_ids AS ids",
        f"content IS NOT NULL AND NOT {has_null_id} AS is_valid",
    )


def decode_toggle_messages(notifications: DataFrame) -> DataFrame:
    """Decode toggle channel messages, adding `is_valid` and their fields. Missing fields default to 0 or false."""
    schema = "id bigint, is_on boolean, user_subscription_id bigint"
    return _decode(notifications, TOGGLE_CHANNEL, schema).selectExpr(
        "* EXCEPT (content)",
        "IF(content IS NULL, NULL, nvl(content.id, 0)) AS preference_id",
        "IF(content IS NULL, NULL, nvl(content.user_subscription_id, 0)) AS user_subscription_id",
        "IF(content IS NULL, NULL, nvl(content.is_on, false)) AS is_on",
        "content IS NOT NULL AS is_valid",
    )


def get_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their original columns and a rejection reason."""
    malformed = decoded.filter("NOT is_valid")
    return malformed.selectExpr(*columns_of("notifications"), "'malformed' AS reason")


def explode_message_ids(decoded: DataFrame) -> DataFrame:
    """Explode valid alert messages into one row per id. A rejected message yields one row with `place` 0."""
    explode_expr = (
        "posexplode(IF(is_valid, ids, array(NULL))) AS (index, user_subscription_id)"
    )
    return decoded.selectExpr("seq", "sent_at", "is_valid", explode_expr).selectExpr(
        "seq",
        "IF(is_valid, index + 1, 0) AS place",
        "sent_at",
        "user_subscription_id",
        "IF(is_valid, 'ok', 'rejected') AS status",
    )


def build_fetch_requests(
    decoded: DataFrame, interval: timedelta = FLUSH_INTERVAL
) -> DataFrame:
    """Aggregate valid alert messages into one request per user subscription and tumbling window of `interval`."""
    return (
        decoded.filter("is_valid")
        .selectExpr(
            "seq",
            "sent_at",
            f"{window_start('sent_at', interval)} AS window_start",
            "explode(ids) AS user_subscription_id",
        )
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("count(DISTINCT seq) AS messages"),
            F.expr("min(sent_at) AS first_sent_at"),
        )
    )


def combine_requests(requests: DataFrame) -> DataFrame:
    """Merge partial `build_fetch_requests` aggregates computed from different messages in the same window."""
    return requests.groupBy(*_REQUEST_KEY).agg(
        F.expr("sum(mentions) AS mentions"),
        F.expr("sum(messages) AS messages"),
        F.expr("min(first_sent_at) AS first_sent_at"),
    )


def _decode(notifications: DataFrame, channel: str, schema: str) -> DataFrame:
    # The generator blocks predicate pushdown, so each body is parsed only once.
    content_expr = f"explode(array({parse_strict_object('body', schema)})) AS content"
    return notifications.filter(f"channel = '{channel}'").selectExpr("*", content_expr)

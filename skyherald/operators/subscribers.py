"""Register subscriptions, users and their default preferences."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyherald.functions.literals import timestamp_literal
from skyherald.operators.catalog import explode_by_condition
from skyherald.schemas import SCHEMAS

FOLLOWER_KEY = ["user_id", "subscription_id"]
PREFERENCE_KEY = ["user_subscription_id", "condition_id"]


def build_new_subscriptions(airports: DataFrame, existing: DataFrame) -> DataFrame:
    """Build a subscription for each named airport (airport_id, name) that does not have one yet."""
    candidates = airports.filter("name IS NOT NULL").selectExpr(
        "airport_id AS id",
        "name",
        "concat('subscription_', string(airport_id)) AS view_name",
    )
    return candidates.join(existing, "id", "left_anti")


def derive_users(user_subscriptions: DataFrame, created_at: datetime) -> DataFrame:
    """Build one user with a default name for each distinct user_id."""
    user_ids = user_subscriptions.selectExpr("user_id AS id").distinct()
    return user_ids.selectExpr(
        "id",
        "concat('User ', string(id)) AS name",
        f"{timestamp_literal(created_at)} AS created_at",
    )


def with_default_cursors(user_subscriptions: DataFrame) -> DataFrame:
    """Whole user_subscriptions rows with the declared types; a time column that is absent is null."""
    missing_columns = {"id", "user_id", "subscription_id"} - set(
        user_subscriptions.columns
    )
    if missing_columns:
        raise ValueError(
            f"user subscriptions lack {', '.join(sorted(missing_columns))}"
        )
    return user_subscriptions.to(StructType.fromDDL(SCHEMAS["user_subscriptions"]))


def build_missing_preferences(
    user_subscriptions: DataFrame,
    conditions: DataFrame,
    preferences: DataFrame,
    now: datetime,
) -> DataFrame:
    """Build an enabled preference with a null id for each (user subscription, condition) that has none."""
    user_subscription_ids = user_subscriptions.selectExpr("id AS user_subscription_id")
    missing = explode_by_condition(user_subscription_ids, conditions).join(
        preferences, PREFERENCE_KEY, "left_anti"
    )
    return missing.selectExpr(
        "bigint(NULL) AS id",
        *PREFERENCE_KEY,
        "true AS is_on",
        f"{timestamp_literal(now)} AS last_changed_at",
        "bigint(NULL) AS last_seq",
    )


def validate_follow_requests(
    requests: DataFrame, existing: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return each distinct (user_id, subscription_id) with its `requests` count and validation `outcome`."""
    pairs = requests.selectExpr(
        *(f"bigint({column}) AS {column}" for column in FOLLOWER_KEY)
    )
    validated = _with_rejection_reason(
        pairs.groupBy(FOLLOWER_KEY).agg(F.expr("count(*) AS requests")),
        existing,
        subscriptions,
    )
    return validated.selectExpr(
        *FOLLOWER_KEY, "requests", "nvl(reason, 'enrolled') AS outcome"
    )


def validate_new_followers(
    incoming: DataFrame, existing: DataFrame, subscriptions: DataFrame | None
) -> DataFrame:
    """Return the deduplicated new user subscriptions, with a `reason` for any key constraint violation.

    If rows share an id or a (user_id, subscription_id) pair, all but the first are rejected.
    If `subscriptions` is None, the foreign key check on subscription_id is skipped.
    """
    dedup_keys = ["id", *FOLLOWER_KEY]
    cursor_aggs = [
        F.max(column).alias(column) for column in ("pushed_at", "alerts_triggered_at")
    ]
    new = (
        incoming.groupBy(dedup_keys)
        .agg(*cursor_aggs)
        .join(existing, dedup_keys, "left_anti")
    )
    validated = _with_rejection_reason(new, existing, subscriptions).join(
        existing.selectExpr("id", "true AS is_taken"), "id", "left"
    )
    is_duplicate = "row_number() OVER (PARTITION BY {} ORDER BY reason, id, user_id, subscription_id) > 1"
    for predicate, reason in (
        ("id IS NULL", "null_id"),
        (f"is_taken OR {is_duplicate.format('id')}", "id_taken"),
        (is_duplicate.format("user_id, subscription_id"), "already_following"),
    ):
        validated = validated.withColumn(
            "reason", F.expr(f"nvl(reason, IF({predicate}, '{reason}', NULL))")
        )
    return validated.drop("is_taken")


def find_inactive_followers(
    user_subscriptions: DataFrame, preferences: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return followers that have no enabled preference or whose last push was strictly before `cutoff`."""
    enabled_ids = (
        preferences.filter("is_on")
        .selectExpr("user_subscription_id AS id", "true AS listens")
        .distinct()
    )
    flagged = user_subscriptions.join(enabled_ids, "id", "left")
    return flagged.filter(
        f"listens IS NULL OR pushed_at < {timestamp_literal(cutoff)}"
    ).drop("listens")


def _with_rejection_reason(
    pairs: DataFrame, existing: DataFrame, subscriptions: DataFrame | None
) -> DataFrame:
    flagged = pairs.join(
        existing.selectExpr(*FOLLOWER_KEY, "true AS follows"), FOLLOWER_KEY, "left"
    )
    if subscriptions is None:
        flagged = flagged.selectExpr("*", "true AS is_known")
    else:
        known_subscriptions = subscriptions.selectExpr(
            "id AS subscription_id", "true AS is_known"
        )
        flagged = flagged.join(known_subscriptions, "subscription_id", "left")
    reason = """CASE
        WHEN user_id IS NULL OR subscription_id IS NULL THEN 'null_id'
        WHEN is_known IS NULL THEN 'unknown_subscription'
        WHEN follows THEN 'already_following' END"""
    return flagged.selectExpr(*pairs.columns, f"{reason} AS reason")

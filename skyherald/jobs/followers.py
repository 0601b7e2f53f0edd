"""Add and remove subscribers, along with their preferences, while the service is running."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.jobs import names
from skyherald.operators import subscribers
from skyherald.operators.ids import fill_missing_ids
from skyherald.operators.subscribers import FOLLOWER_KEY
from skyherald.schemas import SCHEMAS
from skyherald.sources.scratch import materialize
from skyherald.sources.store import Transaction


def enroll(tx: Transaction, user_subscriptions: DataFrame, now: datetime) -> None:
    """Add user subscriptions with preassigned ids, and create any missing preferences as enabled.

    Existing rows are skipped, and rows that would violate a key constraint are quarantined.
    """
    tx.create(names.USER_SUBSCRIPTIONS, SCHEMAS[names.USER_SUBSCRIPTIONS])
    subscriptions = (
        tx.read(names.SUBSCRIPTIONS) if tx.has(names.SUBSCRIPTIONS) else None
    )
    incoming = subscribers.with_default_cursors(user_subscriptions)
    validated = materialize(
        subscribers.validate_new_followers(
            incoming, tx.read(names.USER_SUBSCRIPTIONS), subscriptions
        ),
        "followers",
    )
    tx.append(
        names.quarantine_table("followers"), validated.filter("reason IS NOT NULL")
    )
    _add_subscribers(tx, validated.filter("reason IS NULL").drop("reason"), now)
    _add_preferences(tx, tx.read(names.USER_SUBSCRIPTIONS), now)


def process_subscription_requests(
    tx: Transaction, requests: DataFrame, now: datetime
) -> DataFrame:
    """Enroll each requested (user_id, subscription_id) once, with a new id and all conditions enabled.

    Returns the `validate_follow_requests` rows with the new `id`. Duplicate and rejected requests
    are quarantined.
    """
    existing = tx.read(names.USER_SUBSCRIPTIONS)
    validated = materialize(
        subscribers.validate_follow_requests(
            requests, existing, tx.read(names.SUBSCRIPTIONS)
        ),
        "requests",
    )
    is_enrolled = "outcome = 'enrolled'"
    rejected = validated.selectExpr(
        *FOLLOWER_KEY,
        f"requests - int({is_enrolled}) AS requests",
        f"IF({is_enrolled}, 'repeated_request', outcome) AS reason",
    )
    tx.append(
        names.quarantine_table("follow_requests"), rejected.filter("requests > 0")
    )
    accepted = validated.filter(is_enrolled).selectExpr("*", "bigint(NULL) AS id")
    enrolled = materialize(
        fill_missing_ids(
            accepted,
            FOLLOWER_KEY,
            _read_including_deleted(tx, names.USER_SUBSCRIPTIONS),
        ),
        "enrolled",
    )
    _add_subscribers(tx, subscribers.with_default_cursors(enrolled), now)
    _add_preferences(tx, enrolled, now)
    return enrolled.unionByName(
        validated.filter(f"NOT {is_enrolled}"), allowMissingColumns=True
    )


def remove_subscribers(tx: Transaction, ids: DataFrame) -> None:
    """Delete user subscriptions by `id`, along with their preferences.

    Unknown and duplicate ids are ignored. Deleted rows are logged so that their ids are never reused.
    """

    def delete_rows(table_name: str, key_column: str, keys: DataFrame) -> DataFrame:
        table = tx.read(table_name)
        delete_keys = keys.select(F.col("id").alias(key_column))
        tx.replace(
            table_name,
            table.join(delete_keys, key_column, "left_anti").select(table.columns),
        )
        return tx.append(
            names.deleted_rows_table(table_name),
            table.join(delete_keys, key_column, "left_semi").select(table.columns),
        ).result()

    deleted_subscribers = delete_rows(names.USER_SUBSCRIPTIONS, "id", ids)
    delete_rows(names.PREFERENCES, "user_subscription_id", deleted_subscribers)


def _add_subscribers(
    tx: Transaction, user_subscriptions: DataFrame, now: datetime
) -> None:
    users = subscribers.derive_users(user_subscriptions, now)
    if tx.has(names.USERS):
        users = users.join(tx.read(names.USERS), "id", "left_anti")
    tx.upsert(names.USERS, users, ["id"])
    tx.upsert(names.USER_SUBSCRIPTIONS, user_subscriptions, ["id"])


def _add_preferences(
    tx: Transaction, user_subscriptions: DataFrame, now: datetime
) -> None:
    missing_preferences = subscribers.build_missing_preferences(
        user_subscriptions, tx.read(names.CONDITIONS), tx.read(names.PREFERENCES), now
    )
    preferences_with_ids = fill_missing_ids(
        missing_preferences,
        subscribers.PREFERENCE_KEY,
        _read_including_deleted(tx, names.PREFERENCES),
    )
    tx.upsert(names.PREFERENCES, preferences_with_ids, ["id"])


def _read_including_deleted(tx: Transaction, table_name: str) -> DataFrame:
    return (
        tx.read(table_name).union(tx.read(names.deleted_rows_table(table_name)))
        if tx.has(names.deleted_rows_table(table_name))
        else tx.read(table_name)
    )

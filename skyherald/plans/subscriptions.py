"""Plans for managing rules, subscriptions, subscribers and subscription targets."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyherald.jobs import followers, names, setup, upkeep
from skyherald.operators import flights, pushes, scopes, subscribers
from skyherald.operators.catalog import DEFAULT_RULES, ThresholdRule, read_catalog
from skyherald.operators.fanout import Audience
from skyherald.operators.merge import current_versions
from skyherald.operators.scopes import Scope
from skyherald.plans.common import (
    FEEDS_END_AT,
    SNAPSHOT_AT,
    open_seeded_store,
    open_store,
    parse_input_tables,
    load_scopes,
    load_targets,
)
from skyherald.schemas import TARGET_KEY
from skyherald.sources.delivered_files import AIRPORTS, ROUTES
from skyherald.sources.scratch import materialize
from skyherald.sources.store import Store, Transaction
from skyherald.sources.tables import TableFolder, TableReader


def seed_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Iterable[ThresholdRule] = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the initial condition catalog by matching threshold rules to templates by name."""
    templates = TableFolder(spark, data_dir).read(names.TEMPLATES)
    store = open_store(spark, out_dir)
    store.run(lambda tx: setup.seed_conditions(tx, templates, rules))
    return store.read(names.CATALOG)


def provision_subscriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = setup.HOME_COUNTRY,
    airport_count: int = setup.AIRPORT_COUNT,
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Create a subscription and a flights view for each of a country's busiest destination airports."""
    tables = TableFolder(spark, data_dir)
    routes, airports = parse_input_tables(spark, data_dir, ROUTES, AIRPORTS)
    store = open_seeded_store(tables, out_dir)
    provisioned = store.run(
        lambda tx: setup.provision_subscriptions(
            tx, routes, airports, country, airport_count
        )
    )
    setup.publish_scope_views(provisioned, tables.read(names.FLIGHTS), as_of)
    return _flag_new_rows(
        store.read(names.SUBSCRIPTIONS), tables.read(names.SUBSCRIPTIONS)
    )


def enroll_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Load users and their subscriptions, and insert any missing preferences as enabled."""
    tables = TableFolder(spark, data_dir)
    store = open_seeded_store(
        tables, out_dir, only=[names.CONDITIONS, names.PREFERENCES]
    )
    store.run(
        lambda tx: followers.enroll(tx, tables.read(names.USER_SUBSCRIPTIONS), now)
    )
    enrolled = store.read(names.PREFERENCES).drop("last_seq")
    return _flag_new_rows(enrolled, tables.read(names.PREFERENCES))


def split_active_flights(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Add an `is_active` flag to each flight and register the active_flights and inactive_flights views."""
    schedule = TableFolder(spark, data_dir).read(names.FLIGHTS)
    flights.active_flights(schedule, as_of).createOrReplaceTempView("active_flights")
    flights.inactive_flights(schedule, as_of).createOrReplaceTempView(
        "inactive_flights"
    )
    return schedule.selectExpr("*", f"{flights.is_active(as_of)} AS is_active")


def subscription_flights(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return each subscription's standard scope: the active flights inbound to its airport."""
    return load_scopes(TableFolder(spark, data_dir), as_of).drop("arrival_time")


def rebuild_subscription_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the table that maps each subscription to its target flights and airports."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    store.run(lambda tx: setup.rebuild_targets(tx, as_of))
    return store.read(names.TARGETS)


def expire_subscription_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    built_at: datetime = SNAPSHOT_AT,
    now: datetime = FEEDS_END_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Expire the targets for landed flights and their airports, and return them with active alert counts."""

    def build_and_expire(tx: Transaction) -> None:
        if not tx.has(names.TARGETS):
            setup.rebuild_targets(tx, built_at)
        upkeep.expire_targets(tx, built_at, now)

    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    store.run(build_and_expire)
    alert_counts = (
        store.read(names.ALERTS)
        .filter("is_on")
        .groupBy(*TARGET_KEY)
        .agg(F.expr("count(*) AS n"))
    )
    expired = store.read(upkeep.EXPIRED_TARGETS).join(alert_counts, TARGET_KEY, "left")
    return expired.selectExpr(
        *scopes.SUBSCRIPTION_TARGET_KEY, "expired_at", "nvl(n, 0) AS alerts_on"
    )


def target_checks(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the checks a feed must evaluate for each monitored flight and its two airports."""
    tables = TableFolder(spark, data_dir)
    return scopes.target_checks(load_scopes(tables, as_of), read_catalog(tables))


def custom_scope_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    definitions: Sequence[Scope] = scopes.AIRPORT_DESK_SCOPES,
    as_of: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Resolve user-defined scopes (airport desk scopes by default) into each subscription's targets."""
    tables = TableFolder(spark, data_dir)
    scoped_flights = scopes.custom_scopes(
        tables.read(names.SUBSCRIPTIONS), tables.read(names.FLIGHTS), definitions, as_of
    )
    return scopes.subscription_targets(scoped_flights, "scope_name")


def reassign_subscription_scopes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign the `departures` scope to departure-heavy airports, then `disrupted` to any with cancellations."""
    tables = TableFolder(spark, data_dir)
    root = open_seeded_store(tables, out_dir).root
    schedule = tables.read(names.FLIGHTS)
    movements = schedule.selectExpr(
        "stack(2, source_airport_id, 1, destination_airport_id, -1) AS (id, leaves)"
    )
    traffic_scopes = (
        tables.read(names.SUBSCRIPTIONS)
        .join(
            movements.groupBy("id").agg(F.expr("sum(leaves) AS surplus")), "id", "left"
        )
        .selectExpr("id", "IF(surplus > 0, 'departures', 'standard')")
    )
    disrupted_scopes = schedule.filter("status = 'cancelled'").selectExpr(
        "destination_airport_id", "'disrupted'"
    )

    def apply_assignments(tx: Transaction, assignments: DataFrame) -> None:
        setup.define_scopes(tx, scopes.AIRPORT_DESK_SCOPES)
        setup.assign_scopes(tx, assignments.toDF("subscription_id", "scope_name"))

    Store(spark, root).run(lambda tx: apply_assignments(tx, traffic_scopes))
    Store(spark, root).run(lambda tx: apply_assignments(tx, disrupted_scopes))
    store = Store(spark, root)
    store.run(lambda tx: setup.rebuild_targets(tx, as_of))
    resolved_scopes = scopes.resolve_scope_names(
        store.read(names.SUBSCRIPTIONS), setup.read_scopes(store)
    )
    return resolved_scopes.join(store.read(names.TARGETS), "subscription_id")


def admit_follow_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | str = "user_subscriptions",
    now: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Enroll (user_id, subscription_id) `requests`, a DataFrame or table name, that satisfy key constraints."""
    tables = TableFolder(spark, data_dir)
    requests_df = (
        spark.read.parquet(tables.path(requests))
        if isinstance(requests, str)
        else requests
    )
    store = open_seeded_store(tables, out_dir)
    outcomes = store.run(
        lambda tx: followers.process_subscription_requests(tx, requests_df, now)
    )
    enrolled = store.read(names.USER_SUBSCRIPTIONS).join(outcomes, "id", "left_semi")
    return outcomes.join(
        _count_preferences_and_pending(store, enrolled, now), "id", "left"
    ).selectExpr(
        *subscribers.FOLLOWER_KEY,
        "requests",
        "outcome",
        "id AS user_subscription_id",
        "nvl(preferences, 0) AS preferences_added",
        "nvl(pending, 0) AS backlog",
    )


def remove_followers(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_AT,
    idle: timedelta = timedelta(days=1),
    out_dir: str | None = None,
) -> DataFrame:
    """Remove subscribers that are fully muted or have had no push for longer than `idle`; return a summary."""

    def remove_inactive(tx: Transaction) -> DataFrame:
        subscriber_tables = tx.read(names.USER_SUBSCRIPTIONS), tx.read(
            names.PREFERENCES
        )
        inactive = materialize(
            subscribers.find_inactive_followers(*subscriber_tables, now - idle),
            "dormant",
        )
        counts = _count_preferences_and_pending(tx, inactive, now)
        followers.remove_subscribers(tx, inactive)
        return inactive.join(counts, "id", "left")

    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    removed = store.run(remove_inactive)
    remaining_counts = store.read(names.USER_SUBSCRIPTIONS).groupBy("user_id").count()
    return removed.join(remaining_counts, "user_id", "left").selectExpr(
        "id AS user_subscription_id",
        *subscribers.FOLLOWER_KEY,
        "nvl(preferences, 0) AS preferences_removed",
        "nvl(pending, 0) AS undelivered",
        "nvl(count, 0) AS subscriptions_left",
    )


def _count_preferences_and_pending(
    tables: TableReader, user_subscriptions: DataFrame, now: datetime
) -> DataFrame:
    """How many `preferences` and `pending` alerts each `id` of `user_subscriptions` has, if it has any."""
    user_subscription_ids = user_subscriptions.selectExpr("id AS user_subscription_id")
    preferences = tables.read(names.PREFERENCES).join(
        user_subscription_ids, "user_subscription_id", "left_semi"
    )
    audience = Audience(load_targets(tables, now), user_subscriptions, preferences)
    fetches = pushes.build_fetches_at(audience.listeners(), now)
    pending = pushes.get_pending_alerts(
        fetches, current_versions(tables.read(names.ALERTS)), audience
    )
    return (
        preferences.selectExpr("user_subscription_id AS id", "false AS is_alert")
        .union(pending.selectExpr("user_subscription_id", "true"))
        .groupBy("id")
        .agg(
            F.expr("count_if(NOT is_alert) AS preferences"),
            F.expr("count_if(is_alert) AS pending"),
        )
    )


def _flag_new_rows(after: DataFrame, before: DataFrame) -> DataFrame:
    joined = after.join(before.selectExpr("id", "true AS was_there"), "id", "left")
    return joined.selectExpr(*after.columns, "was_there IS NULL AS is_new")

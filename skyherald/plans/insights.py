"""Exact analytics on alert history, audiences, sensors, flights and the route network."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyherald.analytics import audience, history, network, operations, sensors
from skyherald.jobs import names
from skyherald.operators.catalog import read_catalog
from skyherald.operators.fanout import find_affected_listeners
from skyherald.operators.flights import active_flights
from skyherald.plans.common import (
    FEEDS_END_AT,
    SNAPSHOT_AT,
    load_audience,
    load_staged_changes,
    load_preference_events,
    classify_staged_batches,
    parse_input_tables,
    overwrite_and_read,
    load_targets,
)
from skyherald.sources.delivered_files import ROUTES
from skyherald.sources.scratch import materialize
from skyherald.sources.tables import TableFolder


def alert_episodes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the intervals during which each alert was on, since the state table keeps no history."""
    return overwrite_and_read(
        "alert_episodes", _load_episodes(TableFolder(spark, data_dir)), out_dir
    )


def flapping_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    span: timedelta = timedelta(minutes=30),
    least_flips: int = 4,
) -> DataFrame:
    """Find alerts that flood subscribers by changing state at least `least_flips` times within `span`."""
    return history.detect_flapping(
        load_staged_changes(TableFolder(spark, data_dir)), span, least_flips
    )


def swallowed_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find on-reports that were suppressed by a newer off-report in the same batch."""
    tables = TableFolder(spark, data_dir)
    staged = tables.read(names.STAGING)
    alerts = tables.read(names.ALERTS)
    return history.swallowed_alarms(staged, read_catalog(tables), alerts)


def late_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state transitions caused by late-arriving reports that overrode newer data."""
    return history.late_flips(classify_staged_batches(TableFolder(spark, data_dir)))


def change_suppression_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the report volume that the merge suppresses, by template, by target type and overall."""
    tables = TableFolder(spark, data_dir)
    staged = tables.read(names.STAGING)
    alerts = tables.read(names.ALERTS)
    return history.build_suppression_rollup(staged, read_catalog(tables), alerts)


def changes_with_last_reading(
    spark: SparkSession, data_dir: str, *, max_age: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Enrich each change with its latest reading, since alert payloads are not refreshed."""
    tables = TableFolder(spark, data_dir)
    return history.with_latest_reading(
        load_staged_changes(tables), tables.read(names.READINGS), max_age
    )


def batch_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Count the staged reports, alert changes and affected subscribers in each batch."""
    tables = TableFolder(spark, data_dir)
    changes = materialize(load_staged_changes(tables), "changes")
    affected_listeners = find_affected_listeners(changes, load_audience(tables, as_of))
    staged = tables.read(names.STAGING)
    metrics = history.batch_metrics(
        staged, read_catalog(tables), changes, affected_listeners
    )
    return overwrite_and_read("batch_metrics", metrics, out_dir)


def feed_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    stale_before: datetime = FEEDS_END_AT - timedelta(minutes=30),
) -> DataFrame:
    """Find subscribed condition-target pairs whose reports are missing or stale."""
    tables = TableFolder(spark, data_dir)
    return history.find_coverage_gaps(
        load_targets(tables, as_of),
        read_catalog(tables),
        tables.read(names.STAGING),
        tables.read(names.ALERTS),
        stale_before,
    )


def alert_reach(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Count the subscribers that each active alert reaches, and check for duplicate recipients."""
    tables = TableFolder(spark, data_dir)
    return audience.alert_reach(tables.read(names.ALERTS), load_audience(tables, as_of))


def delivery_backlog(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Report each subscription's lagging subscribers and the size and age of their delivery backlog."""
    tables = TableFolder(spark, data_dir)
    alerts = tables.read(names.ALERTS)
    subscriptions = tables.read(names.SUBSCRIPTIONS)
    return audience.delivery_backlog(
        alerts, load_audience(tables, as_of), subscriptions
    )


def user_alert_digest(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT, top: int = 5
) -> DataFrame:
    """Build one digest per user of the active alerts across all their subscriptions."""
    tables = TableFolder(spark, data_dir)
    alerts = tables.read(names.ALERTS)
    conditions = tables.read(names.CONDITIONS)
    return audience.build_user_digests(
        alerts, load_audience(tables, as_of), conditions, top
    )


def condition_mute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure alert fatigue as each condition's mute rate before and after the toggle requests."""
    tables = TableFolder(spark, data_dir)
    preferences = tables.read(names.PREFERENCES)
    conditions = tables.read(names.CONDITIONS)
    return audience.compute_mute_rates(
        preferences, load_preference_events(tables), conditions
    )


def threshold_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (80, 90, 100, 110, 120),
) -> DataFrame:
    """Backtest looser and stricter thresholds on the recorded readings."""
    tables = TableFolder(spark, data_dir)
    return sensors.backtest_thresholds(
        tables.read(names.READINGS), read_catalog(tables), percents
    )


def sensor_outliers(
    spark: SparkSession, data_dir: str, *, deviations: float = 8
) -> DataFrame:
    """Flag outlier readings, which are likely sensor faults, before they trigger false alerts."""
    tables = TableFolder(spark, data_dir)
    return sensors.detect_outliers(
        tables.read(names.READINGS), read_catalog(tables), deviations
    )


def flight_alert_board(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Summarize the active alerts on each active flight and its airports, and identify the most severe."""
    tables = TableFolder(spark, data_dir)
    flights = active_flights(tables.read(names.FLIGHTS), as_of)
    return operations.build_alert_board(
        flights, tables.read(names.ALERTS), tables.read(names.CONDITIONS)
    )


def flight_alert_exposure(
    spark: SparkSession, data_dir: str, *, open_until: datetime = FEEDS_END_AT
) -> DataFrame:
    """Find flights that departed, were en route or arrived while a relevant alert was active."""
    tables = TableFolder(spark, data_dir)
    flights = tables.read(names.FLIGHTS)
    conditions = tables.read(names.CONDITIONS)
    return operations.compute_alert_exposure(
        flights, _load_episodes(tables), conditions, open_until
    )


def condition_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conditions that fire together on the same targets, as candidates for bundling."""
    return operations.condition_cooccurrence(
        TableFolder(spark, data_dir).read(names.ALERTS)
    )


def disruption_hops(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    least_severity: int = 3,
) -> DataFrame:
    """Compute each airport's hop count over active flights from the nearest airport with a severe alert."""
    tables = TableFolder(spark, data_dir)
    alerts = tables.read(names.ALERTS)
    conditions = tables.read(names.CONDITIONS)
    flights = active_flights(tables.read(names.FLIGHTS), as_of)
    return network.disruption_hops(alerts, conditions, flights, least_severity)


def group_alert_incidents(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Group same-condition airport alerts connected by active flights, so each incident is handled once."""
    tables = TableFolder(spark, data_dir)
    flights = active_flights(tables.read(names.FLIGHTS), as_of)
    return network.group_alerts_into_incidents(tables.read(names.ALERTS), flights)


def knock_on_flights(
    spark: SparkSession,
    data_dir: str,
    *,
    max_layover: timedelta = timedelta(minutes=90),
) -> DataFrame:
    """Find downstream flights at risk from delays propagating through tight same-airline connections."""
    return network.knock_on_flights(
        TableFolder(spark, data_dir).read(names.FLIGHTS), max_layover
    )


def rank_airport_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by centrality in the route network rather than by raw route count."""
    return network.compute_hub_scores(*parse_input_tables(spark, data_dir, ROUTES))


def _load_episodes(tables: TableFolder) -> DataFrame:
    return history.build_alert_episodes(
        load_staged_changes(tables), tables.read(names.ALERTS)
    )

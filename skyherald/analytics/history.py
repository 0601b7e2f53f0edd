"""Reconstruct alert history from the report log, since the state table does not retain it.

Most functions take classified winning reports from `merge.classify_batches`. With one row per key and
batch, window partition size is bounded by the number of batches, even for hot keys.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.literals import timestamp_literal
from skyherald.functions.times import to_micros, seconds_between, shifted
from skyherald.operators.catalog import explode_by_condition
from skyherald.operators.merge import KEY_HISTORY_WINDOW, classify_batches
from skyherald.operators.reports import (
    IS_COMPLETE,
    get_latest_reports,
    with_target_type,
    strip_payloads,
)
from skyherald.operators.sequences import Sequences, last_non_null, slices_needed
from skyherald.operators.thresholds import HAS_FINITE_VALUE
from skyherald.schemas import ALERT_KEY, FLIGHT, TARGET_KEY


def build_alert_episodes(changes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each alert's active intervals, with `alerts` as the initial state. Open ones have a null end."""
    columns = ["condition_id", "target_id", "target_type", "is_on"]
    initially_active = alerts.filter("is_on").selectExpr(
        *columns, "timestamp(NULL) AS batch_ts", "updated_at AS started_at"
    )
    return (
        initially_active.union(changes.selectExpr(*columns, "batch_ts", "batch_ts"))
        .selectExpr(
            "*",
            f"int(count_if(is_on) OVER ({KEY_HISTORY_WINDOW})) AS episode_no",
            f"lead(started_at) OVER ({KEY_HISTORY_WINDOW}) AS ended_at",
        )
        .filter("is_on")
        .selectExpr(
            "condition_id",
            "target_id",
            "episode_no",
            "target_type",
            "started_at",
            "ended_at",
            f"{seconds_between('started_at', 'ended_at')} AS duration_seconds",
        )
    )


def detect_flapping(
    changes: DataFrame, window_duration: timedelta, min_flips: int
) -> DataFrame:
    """Return keys that flip at least `min_flips` times within `window_duration`, and when they peak."""
    forward_window = f"""PARTITION BY target_id, condition_id ORDER BY unix_micros(batch_ts)
        RANGE BETWEEN CURRENT ROW AND {to_micros(window_duration) - 1} FOLLOWING"""
    return (
        changes.filter("change_type = 'flip'")
        .selectExpr("*", f"count(*) OVER ({forward_window}) AS flips")
        .groupBy("condition_id", "target_id", "target_type")
        .agg(
            F.expr("count(*) AS total_flips"),
            F.expr("max(flips) AS peak_flips"),
            F.expr("min_by(batch_ts, struct(-flips, batch_ts)) AS peak_start"),
        )
        .filter(f"peak_flips >= {min_flips}")
    )


def swallowed_alarms(
    reports: DataFrame, catalog: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Find batches in which an inactive key's on-reports were superseded by an off-report."""
    latest_reports = get_latest_reports(
        strip_payloads(reports),
        catalog,
        on_reports="count(DISTINCT IF(is_on, seq, NULL))",
        first_on_at="min(IF(is_on, received_at, NULL))",
        last_on_at="max(IF(is_on, received_at, NULL))",
    )
    return (
        classify_batches(latest_reports, alerts)
        .filter("on_reports > 0 AND NOT is_on AND NOT nvl(was_on, false)")
        .selectExpr(
            "batch_ts",
            "condition_id",
            "target_id",
            "on_reports",
            "first_on_at",
            "last_on_at",
            "seq AS winner_seq",
        )
    )


def late_flips(classified: DataFrame) -> DataFrame:
    """Find state transitions caused by a report older than one already seen for the key."""
    preceding_window = (
        f"{KEY_HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    newest_known = (
        f"greatest(stored_received_at, max(received_at) OVER ({preceding_window}))"
    )
    return (
        classified.selectExpr("*", f"{newest_known} AS newest_known_at")
        .filter("change_type = 'flip' AND received_at < newest_known_at")
        .selectExpr(
            "batch_ts",
            "condition_id",
            "target_id",
            "is_on",
            "received_at",
            "newest_known_at",
            f"{seconds_between('received_at', 'newest_known_at')} AS seconds_behind",
        )
    )


def build_suppression_rollup(
    reports: DataFrame, catalog: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Count valid reports, winning reports and changes per template, per target type and in total."""
    classified = classify_batches(
        get_latest_reports(strip_payloads(reports), catalog, reports="count(*)"), alerts
    )
    rollup_levels = (
        "stack(3, 'template', name, 'target_type', target_type, 'total', 'all')"
    )
    count_cols = ["reports", "winners", "changes"]
    return (
        classified.groupBy("condition_id")
        .agg(
            F.expr("sum(reports) AS reports"),
            F.expr("count(*) AS winners"),
            F.expr("count(change_type) AS changes"),
        )
        .join(catalog, "condition_id")
        .selectExpr(f"{rollup_levels} AS (level, group_name)", *count_cols)
        .groupBy("level", "group_name")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_cols))
        .selectExpr("*", "1 - changes / reports AS suppressed_share")
    )


def with_latest_reading(
    changes: DataFrame, readings: DataFrame, max_age: timedelta
) -> DataFrame:
    """As-of join each change to its key's latest finite reading, at most `max_age` before its report.

    Changes and readings are unioned into one ordered sequence per key to avoid a many-to-many join.
    """
    valid_readings = readings.filter(
        f"condition_id IS NOT NULL AND target_id IS NOT NULL AND {HAS_FINITE_VALUE}"
    ).selectExpr(*ALERT_KEY, "received_at", "false AS is_change", "seq", "value")
    change_events = changes.selectExpr(
        *ALERT_KEY, "received_at", "true AS is_change", "batch_ts", "is_on"
    )
    timeline = Sequences.of(
        valid_readings.unionByName(change_events, allowMissingColumns=True),
        ALERT_KEY,
        ["received_at", "is_change", "seq"],
        slices_needed(valid_readings, ALERT_KEY),
        distinct=True,
    )
    is_recent = f"last.received_at >= {shifted('received_at', -max_age)}"
    return (
        timeline.look_back(
            last=last_non_null("IF(is_change, NULL, struct(seq, received_at, value))")
        )
        .result()
        .filter("is_change")
        .selectExpr("*", f"IF({is_recent}, last, NULL) AS reading")
        .selectExpr(
            "batch_ts",
            "condition_id",
            "target_id",
            "is_on",
            "received_at",
            "reading.seq AS reading_seq",
            "reading.received_at AS reading_at",
            "reading.value AS reading_value",
        )
    )


def batch_metrics(
    reports: DataFrame,
    catalog: DataFrame,
    changes: DataFrame,
    affected_subscriptions: DataFrame,
) -> DataFrame:
    """Return the staged report volume, alert changes and subscriptions served for each batch."""
    staging_metrics = (
        with_target_type(reports, catalog, "left")
        .groupBy("batch_ts")
        .agg(
            F.expr("count(*) AS staged_rows"),
            F.expr("sum(octet_length(payload)) AS payload_bytes"),
            F.expr(
                f"count(DISTINCT IF(target_type = '{FLIGHT}', target_id, NULL)) AS flights_seen"
            ),
        )
    )
    change_counts = changes.groupBy("batch_ts").agg(F.expr("count(*) AS changes"))
    served_counts = affected_subscriptions.groupBy("batch_ts").agg(
        F.expr("count(*) AS subscriptions_served")
    )
    return (
        staging_metrics.join(change_counts, "batch_ts", "left")
        .join(served_counts, "batch_ts", "left")
        .fillna(0)
    )


def compute_open_totals(alerts: DataFrame) -> DataFrame:
    """Count active alerts per condition as `opening`, omitting conditions that have none."""
    return (
        alerts.filter("is_on")
        .groupBy("condition_id")
        .agg(F.expr("count(*) AS opening"))
    )


def update_open_totals(open_totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` incrementally to the `compute_open_totals` result without rescanning the alerts."""
    deltas = changes.selectExpr(
        "condition_id",
        "CASE WHEN is_on THEN 1 WHEN change_type = 'flip' THEN -1 ELSE 0 END",
    )
    return (
        open_totals.union(deltas)
        .groupBy("condition_id")
        .agg(F.expr("sum(opening) AS opening"))
    )


def count_open_alerts_by_batch(
    batches: DataFrame,
    changes: DataFrame,
    open_totals: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """Count the alerts raised, cleared and left open for each batch and condition.

    `open_totals` is the result of `compute_open_totals` before the first batch.
    """
    group_keys = ["batch_ts", "condition_id"]
    batch_conditions = explode_by_condition(
        batches.select("batch_ts").distinct(), conditions
    )
    change_counts = changes.groupBy(*group_keys).agg(
        F.expr("count_if(is_on) AS raised"),
        F.expr("count_if(NOT is_on AND change_type = 'flip') AS cleared"),
    )
    net_change = (
        "sum(raised - cleared) OVER (PARTITION BY condition_id ORDER BY batch_ts)"
    )
    return (
        batch_conditions.join(change_counts, group_keys, "left")
        .join(open_totals, "condition_id", "left")
        .fillna(0)
        .selectExpr(
            *group_keys, "raised", "cleared", f"opening + {net_change} AS open_alerts"
        )
    )


def find_coverage_gaps(
    targets: DataFrame,
    catalog: DataFrame,
    reports: DataFrame,
    alerts: DataFrame,
    stale_before: datetime,
) -> DataFrame:
    """Find subscribed (target, condition) pairs that have no report, or none since `stale_before`."""
    watched_targets = targets.groupBy(*TARGET_KEY).agg(
        F.expr("count(*) AS watching_subscriptions")
    )
    last_reports = (
        reports.filter(IS_COMPLETE)
        .groupBy(*ALERT_KEY)
        .agg(F.expr("max(received_at) AS last_report_at"))
    )
    return (
        watched_targets.join(catalog, "target_type")
        .join(last_reports, ALERT_KEY, "left")
        .filter(
            f"last_report_at IS NULL OR last_report_at < {timestamp_literal(stale_before)}"
        )
        .join(alerts.selectExpr(*ALERT_KEY, "is_on AS stored_is_on"), ALERT_KEY, "left")
        .selectExpr(
            "condition_id",
            "target_id",
            "target_type",
            "IF(last_report_at IS NULL, 'never', 'stale') AS gap",
            "last_report_at",
            "watching_subscriptions",
            "stored_is_on",
        )
    )

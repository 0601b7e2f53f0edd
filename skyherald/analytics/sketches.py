"""Approximate aggregations using fixed-size, mergeable sketches that each task builds locally."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.literals import timestamp_literal
from skyherald.functions.times import seconds_between
from skyherald.operators.fanout import TOPIC_KEY, Audience
from skyherald.operators.reports import usable_reports

# A theta sketch of 2**14 entries is exact up to that many values and has a standard error of 0.8%
# above that. Unlike Spark's HLL sketch, it gives the same estimate regardless of row order.
_LG_NOMINAL_ENTRIES = 14

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# Per-task frequent-items sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_target_sketches(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the valid report count and a theta `sketch` of target ids per target type and batch."""
    return (
        usable_reports(reports, catalog)
        .groupBy("target_type", "batch_ts")
        .agg(
            F.expr("count(*) AS reports"),
            F.expr(f"{_theta_sketch_sql('target_id')} AS sketch"),
        )
    )


def estimate_targets_by_batch(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct target counts from `build_target_sketches` output."""
    cumulative_sketch = f"{_theta_union_sql('sketch')} OVER (PARTITION BY target_type ORDER BY batch_ts)"
    return sketches.selectExpr(
        "target_type",
        "batch_ts",
        "reports",
        "theta_sketch_estimate(sketch) AS targets_in_batch",
        f"theta_sketch_estimate({cumulative_sketch}) AS targets_so_far",
    )


def estimate_targets_between(
    sketches: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Estimate distinct target counts over an inclusive batch range from `build_target_sketches` output."""
    return (
        sketches.filter(
            f"batch_ts BETWEEN {timestamp_literal(start)} AND {timestamp_literal(end)}"
        )
        .groupBy("target_type")
        .agg(F.expr(f"theta_sketch_estimate({_theta_union_sql('sketch')}) AS targets"))
    )


def estimate_condition_audience(alerts: DataFrame, audience: Audience) -> DataFrame:
    """Count active alert deliveries per condition and estimate the distinct users and alerts involved."""
    alerts_by_topic = (
        audience.watched(alerts.filter("is_on"))
        .groupBy(*TOPIC_KEY)
        .agg(
            F.expr("count(*) AS alerts"),
            F.expr(f"{_theta_sketch_sql('alert_id')} AS alert_sketch"),
        )
    )
    listeners_by_topic = (
        audience.switches()
        .filter("is_listening")
        .groupBy(*TOPIC_KEY)
        .agg(
            F.expr("count(*) AS listeners"),
            F.expr(f"{_theta_sketch_sql('user_id')} AS user_sketch"),
        )
    )
    return (
        alerts_by_topic.join(listeners_by_topic, TOPIC_KEY)
        .groupBy("condition_id")
        .agg(
            F.expr("sum(alerts * listeners) AS deliveries"),
            F.expr(
                f"theta_sketch_estimate({_theta_union_sql('user_sketch')}) AS users_reached"
            ),
            F.expr(
                f"theta_sketch_estimate({_theta_union_sql('alert_sketch')}) AS alerts_heard"
            ),
        )
    )


def compute_ingest_lag(reports: DataFrame) -> DataFrame:
    """Compute per-batch percentiles of the lag, in seconds, between receiving and merging a report."""
    lag = seconds_between("received_at", "batch_ts")
    return (
        reports.groupBy("batch_ts")
        .agg(
            F.expr("count(*) AS reports"),
            F.expr(
                f"percentile_approx({lag}, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY}) AS lags"
            ),
            F.expr(f"max({lag}) AS max_lag"),
        )
        .selectExpr(
            "batch_ts",
            "reports",
            "lags[0] AS p50_lag",
            "lags[1] AS p95_lag",
            "lags[2] AS p99_lag",
            "max_lag",
        )
    )


def calibrate_thresholds(
    evaluated_readings: DataFrame, firing_rate: float
) -> DataFrame:
    """Suggest a threshold for each condition at which about `firing_rate` of its readings would fire."""
    tail_percentiles = f"percentile_approx(value, array({firing_rate}D, {1 - firing_rate}D), {_PERCENTILE_ACCURACY})"
    return (
        evaluated_readings.groupBy("condition_id", "threshold", "direction")
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr("count_if(is_on) / count(*) AS on_share"),
            F.expr(
                f"{tail_percentiles}[IF(direction = 'below', 0, 1)] AS suggested_threshold"
            ),
        )
        .drop("direction")
    )


def find_frequent_targets(
    reports: DataFrame, catalog: DataFrame, support: float
) -> DataFrame:
    """Return every target whose share of valid reports is at least `support`, and none below half of it.

    The frequent-items sketch tracks enough targets to keep its error below a quarter of `support`, so
    a cutoff at three quarters of `support` satisfies both guarantees.
    """
    max_items_tracked = math.ceil(12 / support)
    separator_pos = "instr(item, ':')"
    return (
        usable_reports(reports, catalog)
        .selectExpr(
            "concat(string(target_id), ':', target_type) AS item",
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS n"),
        )
        .groupBy(F.expr("n > 0"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(n) AS total_reports"),
        )
        .selectExpr(
            "total_reports",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / support)}))",
        )
        .filter(f"count >= {0.75 * support}D * total_reports")
        .selectExpr(
            f"substring(item, {separator_pos} + 1) AS target_type",
            f"bigint(left(item, {separator_pos} - 1)) AS target_id",
            "count AS estimated_reports",
            "total_reports",
        )
    )


def _theta_sketch_sql(column: str) -> str:
    return f"theta_sketch_agg({column}, {_LG_NOMINAL_ENTRIES})"


def _theta_union_sql(sketch: str) -> str:
    return f"theta_union_agg({sketch}, {_LG_NOMINAL_ENTRIES})"

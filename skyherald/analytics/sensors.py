"""Analytics on raw sensor readings: threshold backtesting, outlier detection and gap detection."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.literals import timestamp_literal
from skyherald.functions.times import shifted, window_start
from skyherald.operators.broadcasts import materialize_and_broadcast_if_small
from skyherald.operators.medians import lower_medians
from skyherald.operators.sequences import Sequences, last_non_null, slices_needed
from skyherald.operators.thresholds import (
    breaches_threshold,
    evaluate_thresholds,
    flag_readings,
)
from skyherald.schemas import ALERT_KEY
from skyherald.sources.scratch import materialize

_SPAN_WINDOW_SPEC = (
    "PARTITION BY target_id, condition_id ORDER BY first_seen_at, last_seen_at"
)


def build_reading_sequences(
    readings: DataFrame, catalog: DataFrame, *extra_cols: str
) -> Sequences:
    """Return each key's evaluated readings in time order, with only key, sort and `extra_cols` columns."""
    order_cols = ["received_at", "seq"]
    flagged = flag_readings(readings, catalog).selectExpr(
        *ALERT_KEY, *order_cols, *extra_cols
    )
    return Sequences.of(
        flagged,
        ALERT_KEY,
        order_cols,
        slices_needed(readings, ALERT_KEY),
        distinct=True,
    )


def backtest_thresholds(
    readings: DataFrame, catalog: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Count the alerts each condition would have raised with its threshold scaled to each of `percents`."""
    trial_keys = ["condition_id", "threshold_percent", "trial_threshold"]
    was_flagged = f"nvl({breaches_threshold('previous', 'trial_threshold')}, false)"
    return (
        build_reading_sequences(readings, catalog, "value", "threshold", "direction")
        .look_back(previous=last_non_null("value"))
        .result()
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, percents))})) AS threshold_percent"
        )
        .selectExpr(
            "*", "bigint(threshold) * threshold_percent DIV 100 AS trial_threshold"
        )
        .selectExpr(
            "*", f"{breaches_threshold('value', 'trial_threshold')} AS is_flagged"
        )
        .groupBy("target_id", *trial_keys)
        .agg(
            F.expr("count_if(is_flagged) AS flagged"),
            F.expr(f"count_if(is_flagged AND NOT {was_flagged}) AS raises"),
        )
        .groupBy(*trial_keys)
        .agg(
            F.expr("sum(flagged) AS on_readings"),
            F.expr("sum(raises) AS raises"),
            F.expr("count_if(flagged > 0) AS targets_alerted"),
        )
    )


def detect_outliers(
    readings: DataFrame, catalog: DataFrame, mad_threshold: float
) -> DataFrame:
    """Return readings more than `mad_threshold` median absolute deviations from their condition's median."""
    columns = ["seq", "condition_id", "target_id", "received_at", "value"]
    evaluated = materialize(
        evaluate_thresholds(readings, catalog).select(*columns, "is_on"), "readings"
    )
    abs_deviation = "abs(value - median_value)"
    for name, value_expr in (
        ("median_value", "value"),
        ("median_deviation", abs_deviation),
    ):
        medians = lower_medians(evaluated, "condition_id", value_expr, name)
        evaluated = evaluated.join(
            materialize_and_broadcast_if_small(medians), "condition_id"
        )
    outliers = evaluated.filter(f"{abs_deviation} > {mad_threshold} * median_deviation")
    return outliers.select(*columns, "median_value", "median_deviation", "is_on")


def build_activity_spans(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate readings to each key's first and last timestamp per tumbling window of `max_gap`.

    A gap longer than `max_gap` cannot fit in one window, so none is lost. Hot keys shrink before the shuffle.
    """
    return (
        readings.filter("condition_id IS NOT NULL AND target_id IS NOT NULL")
        .groupBy(
            *ALERT_KEY,
            F.expr(f"{window_start('received_at', max_gap)} AS window_start"),
        )
        .agg(
            F.expr("min(received_at) AS first_seen_at"),
            F.expr("max(received_at) AS last_seen_at"),
        )
        .drop("window_start")
    )


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart."""
    max_previous_end = f"max(last_seen_at) OVER ({_SPAN_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*",
            f"first_seen_at > {shifted(max_previous_end, max_gap)} AS follows_silence",
        )
        .selectExpr(
            "*", f"count_if(follows_silence) OVER ({_SPAN_WINDOW_SPEC}) AS stretch"
        )
        .groupBy(*ALERT_KEY, "stretch")
        .agg(
            F.expr("min(first_seen_at) AS first_seen_at"),
            F.expr("max(last_seen_at) AS last_seen_at"),
        )
        .drop("stretch")
    )


def find_reading_gaps(spans: DataFrame, max_gap: timedelta, now: datetime) -> DataFrame:
    """Find gaps between spans from `merge_spans`, plus trailing gaps that exceed `max_gap` as of `now`."""
    resumed_at_expr = f"lead(first_seen_at) OVER ({_SPAN_WINDOW_SPEC}) AS resumed_at"
    gaps = spans.selectExpr(
        "condition_id", "target_id", "last_seen_at", resumed_at_expr
    )
    return gaps.filter(
        f"resumed_at IS NOT NULL OR last_seen_at < {timestamp_literal(now - max_gap)}"
    )

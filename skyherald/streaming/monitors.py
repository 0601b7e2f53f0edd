"""Streaming monitors for condition firing rates, open alerts, sensor reading gaps and alert fatigue."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyherald.analytics import history, sensors
from skyherald.functions.times import to_micros, shifted, window_start
from skyherald.jobs import ingest, names, receipts, toggles
from skyherald.operators.fanout import TOPIC_KEY
from skyherald.schemas import ALERT_KEY
from skyherald.session import run_concurrently
from skyherald.sources.scratch import materialize
from skyherald.sources.store import Step, Store, Transaction
from skyherald.streaming.batches import close_report_batches
from skyherald.streaming.runner import (
    union_streams,
    select_stream_rows,
    transactional_writer,
)

CONDITION_RATES = "condition_rates"
OPEN_ALERT_COUNTS = "open_alert_counts"
SENSOR_ACTIVITY = "sensor_activity"
RAISES = "topic_raises"
MUTES = "mutes"
MUTE_MATCHES = "mute_matches"

_OPEN_TOTALS = "open_alert_totals"


def track_condition_rates(
    reports: DataFrame,
    store: Store,
    window_duration: timedelta = timedelta(minutes=10),
    slide_duration: timedelta = timedelta(minutes=5),
    allowed_lateness: timedelta = timedelta(minutes=10),
) -> DataStreamWriter:
    """Track the fraction of `is_on` reports per condition over sliding event-time windows.

    Reports more than `allowed_lateness` older than their own batch are dropped. Lateness is relative
    to the batch so that one sender's clock skew cannot make other reports late. Counts are stored in
    the table, so the stream is stateless.
    """
    windows = F.window(
        "received_at",
        *(
            f"{to_micros(span)} microseconds"
            for span in (window_duration, slide_duration)
        ),
    )
    valid_predicate = f"condition_id IS NOT NULL AND received_at >= {shifted('batch_ts', -allowed_lateness)}"
    key_cols = ["window_start", "condition_id"]

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        valid_reports = batch_df.filter(valid_predicate).select(
            "seq", "condition_id", "received_at", "is_on"
        )
        counts = (
            receipts.claim_unprocessed_rows(tx, "rated_reports", valid_reports)
            .distinct()
            .groupBy(windows["start"].alias("window_start"), "condition_id")
            .agg(F.expr("count(*) AS reports"), F.expr("count_if(is_on) AS on_reports"))
        )
        if tx.has(CONDITION_RATES):
            existing_counts = (
                tx.read(CONDITION_RATES)
                .join(counts, key_cols, "left_semi")
                .select(counts.columns)
            )
            sum_exprs = [F.sum(name).alias(name) for name in ("reports", "on_reports")]
            counts = counts.union(existing_counts).groupBy(key_cols).agg(*sum_exprs)
        tx.upsert(
            CONDITION_RATES,
            counts.selectExpr("*", "on_reports / reports AS on_share"),
            key_cols,
        )

    return transactional_writer(reports, store, "track_condition_rates", process_batch)


def track_open_alerts(reports: DataFrame, store: Store) -> DataStreamWriter:
    """Merge reports and append the open alert count per condition after each batch.

    Totals are updated incrementally. They are recomputed from the alerts table only on the first run
    and after another job has written to that table.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        totals_are_current = tx.last_step(_OPEN_TOTALS) == tx.last_written(names.ALERTS)
        merged = close_report_batches(tx, batch_df).merge(tx)
        initial_totals = (
            tx.read(_OPEN_TOTALS)
            if totals_are_current
            else materialize(history.compute_open_totals(merged.before), "open")
        )
        conditions = tx.read(names.CONDITIONS)
        tx.append(
            OPEN_ALERT_COUNTS,
            history.count_open_alerts_by_batch(
                merged.reports, merged.changes, initial_totals, conditions
            ),
        )
        tx.replace(
            _OPEN_TOTALS, history.update_open_totals(initial_totals, merged.changes)
        )
        tx.mark_done(Step(_OPEN_TOTALS, tx.last_written(names.ALERTS)))

    return transactional_writer(reports, store, "track_open_alerts", process_batch)


def track_sensor_activity(
    readings: DataFrame, store: Store, max_gap: timedelta
) -> DataStreamWriter:
    """Sessionize readings into activity spans per sensor; see `sensors.find_reading_gaps` for the gaps.

    Each sensor has one row with a `spans` array, and only sensors with new readings are upserted.
    A late reading, however old, still shortens, splits or closes the gap that contains it.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        spans = sensors.build_activity_spans(batch_df, max_gap)
        if tx.has(SENSOR_ACTIVITY):
            spans = spans.unionByName(
                explode_sensor_spans(
                    tx.read(SENSOR_ACTIVITY).join(spans, ALERT_KEY, "left_semi")
                )
            )
        spans_agg = F.expr(
            "sort_array(collect_list(struct(first_seen_at, last_seen_at))) AS spans"
        )
        tx.upsert(
            SENSOR_ACTIVITY,
            sensors.merge_spans(spans, max_gap).groupBy(*ALERT_KEY).agg(spans_agg),
            ALERT_KEY,
        )

    return transactional_writer(readings, store, "track_sensor_activity", process_batch)


def explode_sensor_spans(activity: DataFrame) -> DataFrame:
    """Explode the table written by `track_sensor_activity` into one row per span."""
    return activity.selectExpr(*ALERT_KEY, "inline(spans)")


def track_mutes_after_alerts(
    reports: DataFrame,
    requests: DataFrame,
    store: Store,
    lookback: timedelta = timedelta(minutes=10),
) -> DataStreamWriter:
    """Join each mute to the alerts raised on its topic within the preceding `lookback` interval.

    New mutes are joined to all raises, and new raises to existing mutes, so each pair is emitted exactly
    once no matter how far either stream lags. Only time slots that can match are read.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        audience = ingest.read_audience(tx)
        existing_logs = [tx.read(name) for name in (RAISES, MUTES) if tx.has(name)]

        def append_raises() -> DataFrame:
            changes = (
                close_report_batches(tx, select_stream_rows(batch_df, "report"))
                .merge(tx)
                .changes
            )
            by_topic = audience.watched(changes.filter("is_on")).groupBy(
                *TOPIC_KEY, "batch_ts"
            )
            raises = by_topic.agg(F.expr("count(*) AS raises"))
            return tx.append(
                RAISES, raises.selectExpr("*", _time_slot_expr("batch_ts", lookback))
            ).result()

        def append_mutes() -> DataFrame:
            events = toggles.apply_requests(
                tx, materialize(select_stream_rows(batch_df, "request"), "requests")
            )
            followers = audience.followers().select(
                "user_subscription_id", "subscription_id"
            )
            mutes = events.filter("NOT is_on").join(
                followers, "user_subscription_id", "left"
            )
            return tx.append(
                MUTES, mutes.selectExpr("*", _time_slot_expr("changed_at", lookback))
            ).result()

        raises, mutes = run_concurrently(tx.spark, append_raises, append_mutes)
        if existing_logs:
            existing_raises, existing_mutes = existing_logs
            tx.append(
                MUTE_MATCHES,
                _join_mutes_to_raises(
                    _prune_to_slot_range(existing_mutes, raises), raises, lookback
                ),
            )
            raises = raises.union(_prune_to_slot_range(existing_raises, mutes))
        tx.append(MUTE_MATCHES, _join_mutes_to_raises(mutes, raises, lookback))

    combined_stream = union_streams(report=reports, request=requests)
    return transactional_writer(
        combined_stream, store, "track_mutes_after_alerts", process_batch
    )


def read_mutes_after_alerts(store: Store) -> DataFrame:
    """Return every mute with the count and latest timestamp of the raises in its lookback interval."""
    match_stats = (
        store.read(MUTE_MATCHES)
        .groupBy("seq")
        .agg(F.expr("sum(raises) AS raises"), F.expr("max(batch_ts) AS last_raise_at"))
    )
    mutes = store.read(MUTES).join(match_stats, "seq", "left")
    return mutes.selectExpr(
        "seq",
        "preference_id",
        "user_subscription_id",
        "condition_id",
        "changed_at",
        "nvl(raises, 0) AS recent_raises",
        "last_raise_at",
    )


def _time_slot_expr(column: str, width: timedelta) -> str:
    return f"unix_micros({window_start(column, width)}) DIV {to_micros(width)} AS slot"


def _prune_to_slot_range(log_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter `log_df` to the slot range of `batch_df`, padded by one. The range predicate allows scan pruning."""
    min_slot, max_slot = batch_df.selectExpr("min(slot) - 1", "max(slot) + 1").first()
    return log_df.filter(
        "false" if min_slot is None else f"slot BETWEEN {min_slot} AND {max_slot}"
    )


def _join_mutes_to_raises(
    mutes: DataFrame, raises: DataFrame, lookback: timedelta
) -> DataFrame:
    """Join on topic and time slot; a raise can only match in its own slot and the next."""
    return (
        mutes.join(
            raises.withColumn("slot", F.expr("explode(array(slot, slot + 1))")),
            [*TOPIC_KEY, "slot"],
        )
        .filter(f"changed_at BETWEEN batch_ts AND {shifted('batch_ts', lookback)}")
        .selectExpr("seq", "batch_ts", "raises")
    )

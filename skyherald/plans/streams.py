"""Plans that run the streaming jobs over a folder's recorded feeds.

Each feed is replayed into an inbox in `deliveries` chunks. The job is stopped after each chunk and
restarted from its checkpoint, and the plan returns the job's final output.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyherald.analytics import ledger, sensors
from skyherald.jobs import names, setup
from skyherald.jobs.delivery import FETCH_LOG
from skyherald.operators.merge import CHANGE_COLUMNS
from skyherald.operators.pushes import with_empty_pushes
from skyherald.plans.common import (
    FEEDS_END_AT,
    SNAPSHOT_AT,
    open_seeded_store,
    open_store,
    overwrite_and_read,
)
from skyherald.plans.ingest import merge_staged_alerts
from skyherald.sources.store import Store
from skyherald.sources.tables import TableFolder
from skyherald.streaming import ingest, listeners, monitors
from skyherald.streaming.escalation import ESCALATIONS, merge_and_escalate
from skyherald.streaming.runner import (
    DEFAULT_DELIVERIES,
    Recording,
    Replay,
    read_channel_stream,
    drain,
    get_inbox,
)
from skyherald.streaming.service import IngestService

# The order in which each feed was recorded.
_ARRIVAL_ORDER = {
    names.STAGING: "unix_micros(batch_ts)",
    names.READINGS: "seq",
    names.REQUESTS: "seq",
    names.NOTIFICATIONS: "unix_micros(sent_at)",
}
_TOGGLE_PUSH_COLUMNS = [
    "seq",
    "preference_id",
    "user_subscription_id",
    "is_on",
    "alert_ids",
    "alerts_json",
]


def stream_stage_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Land the reports in one staging folder per batch, and count the staged and quarantined rows."""
    store = open_store(spark, out_dir)
    reports = _load_recording(store, data_dir, names.STAGING)
    Replay([reports], deliveries).play(ingest.land_reports(reports.stream(), store))
    return (
        ingest.read_landed_reports(store)
        .groupBy("batch_ts")
        .agg(
            F.expr("count_if(area = 'staging') AS staged_rows"),
            F.expr("count_if(area = 'quarantine') AS quarantined_rows"),
            F.expr(
                "sum(IF(area = 'staging', octet_length(payload), 0)) AS payload_bytes"
            ),
        )
    )


def stream_alert_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect each key's state changes on the report stream, starting from an empty alerts table."""
    rule_table_names = [names.CONDITIONS, names.TEMPLATES]
    store = open_seeded_store(
        TableFolder(spark, data_dir), out_dir, only=rule_table_names
    )
    reports = _load_recording(store, data_dir, names.STAGING, batched=True)
    Replay([reports], deliveries).play(ingest.merge_reports(reports.stream(), store))
    return store.read(names.ALERT_CHANGES).selectExpr(*CHANGE_COLUMNS)


def resume_alert_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Stop the streaming merge mid-batch, resume it from persisted state, and return the alerts."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    reports = _load_recording(store, data_dir, names.STAGING, batched=True)
    replay = Replay([reports], deliveries)
    replay.deliver_next()
    drain(ingest.merge_reports(reports.stream(), store))
    replay.deliver_rest()

    reopened_store = Store(spark, store.root)
    drain(
        ingest.merge_reports(
            get_inbox(reopened_store, names.STAGING).stream(), reopened_store
        )
    )
    return reopened_store.read(names.ALERTS)


def stream_alert_pushes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end job: merge each batch, push to affected subscribers and advance their cursors."""
    store = _open_store_with_targets(spark, data_dir, as_of, out_dir)
    reports = _load_recording(store, data_dir, names.STAGING, batched=True)
    Replay([reports], deliveries).play(ingest.merge_and_push(reports.stream(), store))
    return store.read(names.OUTBOX).selectExpr(
        "push_ts AS batch_ts",
        "user_subscription_id",
        "alert_count",
        "on_count",
        "oldest_updated_at",
    )


def stream_alerts_with_toggles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Process reports and toggle requests in one job, so that each sees the other's state updates."""
    store = _open_store_with_targets(spark, data_dir, as_of, out_dir)
    reports = _load_recording(store, data_dir, names.STAGING, batched=True)
    requests = _load_recording(
        store, data_dir, names.REQUESTS, "unix_micros(changed_at)", in_seq_order=True
    )
    writer = ingest.merge_and_push_with_toggles(
        reports.stream(), requests.stream(), store
    )
    Replay([reports, requests], deliveries).play(writer)
    return store.read(names.OUTBOX).selectExpr(
        "kind", "push_ts", "user_subscription_id", "seq", "alert_count", "on_count"
    )


def delivery_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    outbox: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the delivery audit log from `outbox`, or by replaying reports and toggles if it is omitted."""
    if outbox is None:
        store = open_store(spark, out_dir)
        stream_alerts_with_toggles(spark, data_dir, out_dir=store.root)
        outbox = store.folder_of(names.OUTBOX)
    return overwrite_and_read(
        "delivery_ledger",
        ledger.build_delivery_ledger(spark.read.parquet(outbox)),
        out_dir,
    )


def stream_readings_to_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the alerts table by merging raw readings in five-minute batches."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    readings = _load_recording(
        store, data_dir, names.READINGS, "unix_micros(received_at)", batched=True
    )
    Replay([readings], deliveries).play(ingest.merge_readings(readings.stream(), store))
    return store.read(names.ALERTS)


def stream_hold_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the three-minute hold to readings as they arrive, without waiting for late data."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    readings = _load_recording(store, data_dir, names.READINGS)
    Replay([readings], deliveries).play(ingest.hold_readings(readings.stream(), store))
    return store.read(ingest.HELD_REPORTS)


def live_ingest_service(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the reports in bursts to the long-running ingest service, and summarize each merge."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    replay = Replay([_load_recording(store, data_dir, names.STAGING)], deliveries)
    with IngestService(store, targets_as_of=as_of) as service:
        while replay.deliver_next():
            service.end_burst()
    return service.merges()


def serve_alert_notifications(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the alert listener: fetch and push for each notified subscriber, once per 100 milliseconds."""
    store = _open_store_with_targets(spark, data_dir, as_of, out_dir)
    messages = _load_recording(store, data_dir, names.NOTIFICATIONS)
    Replay([messages], deliveries).play(
        listeners.listen_for_alerts(messages.stream(), store)
    )
    fetches = store.read(FETCH_LOG).distinct()
    return with_empty_pushes(
        store.read(names.OUTBOX), fetches, fetches.columns
    ).selectExpr(
        "push_ts AS fetch_at", "user_subscription_id", "alert_ids", "alerts_json"
    )


def relay_burst_to_listener(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = FEEDS_END_AT,
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge a batch in one job, then consume its notifications and push alerts in a separate listener."""
    store = open_store(spark, out_dir)
    merge_staged_alerts(spark, data_dir, now=now, as_of=as_of, out_dir=store.root)
    drain(
        listeners.listen_for_alerts(
            read_channel_stream(store, names.ALERT_MESSAGES), store
        )
    )
    return store.read(names.OUTBOX).selectExpr(
        "push_ts AS fetch_at", "user_subscription_id", "alert_count", "on_count"
    )


def serve_toggle_notifications(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the toggle listener: retract or replay the active alerts for each mute or unmute message."""
    store = _open_store_with_targets(spark, data_dir, as_of, out_dir)
    messages = _load_recording(store, data_dir, names.NOTIFICATIONS)
    Replay([messages], deliveries).play(
        listeners.listen_for_toggles(messages.stream(), store)
    )
    return store.read(names.OUTBOX).selectExpr(*_TOGGLE_PUSH_COLUMNS)


def stream_toggle_pushes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply each toggle request, and push a retraction or replay whenever a preference changes."""
    store = _open_store_with_targets(spark, data_dir, as_of, out_dir)
    requests = _load_recording(store, data_dir, names.REQUESTS)
    Replay([requests], deliveries).play(
        listeners.apply_and_push_toggles(requests.stream(), store)
    )
    return store.read(names.OUTBOX).selectExpr(*_TOGGLE_PUSH_COLUMNS)


def stream_coalesce_notifications(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Coalesce bursts of notifications into one fetch request per subscriber and 100-millisecond window."""
    store = open_store(spark, out_dir)
    messages = _load_recording(store, data_dir, names.NOTIFICATIONS, "seq")
    Replay([messages], deliveries).play(
        listeners.coalesce_notifications(messages.stream(), store)
    )
    return listeners.read_coalesced_requests(store)


def stream_condition_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Track each condition's share of on-reports in ten-minute windows sliding every five minutes."""
    store = open_store(spark, out_dir)
    reports = _load_recording(store, data_dir, names.STAGING, batched=True)
    Replay([reports], deliveries).play(
        monitors.track_condition_rates(reports.stream(), store)
    )
    return store.read(monitors.CONDITION_RATES)


def stream_open_alert_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Track the number of active alerts per condition after every batch, for a dashboard."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    reports = _load_recording(store, data_dir, names.STAGING, batched=True)
    Replay([reports], deliveries).play(
        monitors.track_open_alerts(reports.stream(), store)
    )
    return store.read(monitors.OPEN_ALERT_COUNTS)


def stream_silent_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap: timedelta = timedelta(minutes=5),
    now: datetime = FEEDS_END_AT,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect sensors with no readings for longer than `max_gap`, whose alerts would silently go stale."""
    store = open_store(spark, out_dir)
    readings = _load_recording(store, data_dir, names.READINGS)
    writer = monitors.track_sensor_activity(readings.stream(), store, max_gap)
    Replay([readings], deliveries).play(writer)
    return sensors.find_reading_gaps(
        monitors.explode_sensor_spans(store.read(monitors.SENSOR_ACTIVITY)),
        max_gap,
        now,
    )


def stream_mutes_after_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Correlate the report and toggle streams to find mutes that occur shortly after an alert fires."""
    store = _open_store_with_targets(spark, data_dir, as_of, out_dir)
    reports = _load_recording(store, data_dir, names.STAGING, batched=True)
    requests = _load_recording(store, data_dir, names.REQUESTS)
    writer = monitors.track_mutes_after_alerts(
        reports.stream(), requests.stream(), store
    )
    Replay([reports, requests], deliveries, in_step=False).play(writer)
    return monitors.read_mutes_after_alerts(store)


def stream_overdue_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    patience: timedelta = timedelta(minutes=30),
    least_severity: int = 3,
    deliveries: int = DEFAULT_DELIVERIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the reports and escalate severe alerts that are not cleared within the `patience` timeout."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    reports = _load_recording(store, data_dir, names.STAGING, batched=True)
    Replay([reports], deliveries).play(
        merge_and_escalate(reports.stream(), store, patience, least_severity)
    )
    return store.read(ESCALATIONS)


def _load_recording(
    store: Store,
    data_dir: str,
    feed: str,
    order_expr: str | None = None,
    **options: bool,
) -> Recording:
    feed_df = TableFolder(store.spark, data_dir).read(feed)
    return Recording(
        get_inbox(store, feed), feed_df, order_expr or _ARRIVAL_ORDER[feed], **options
    )


def _open_store_with_targets(
    spark: SparkSession, data_dir: str, as_of: datetime, out_dir: str | None
) -> Store:
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    store.run(lambda tx: setup.rebuild_targets(tx, as_of))
    return store

"""Streaming jobs that merge on/off reports and raw readings into the alerts table.

A batch is merged once a later one starts or an end marker arrives, so it may span micro-batches.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyherald.functions.times import window_end
from skyherald.jobs import ingest, names, receipts, toggles
from skyherald.operators import holds, thresholds
from skyherald.operators.broadcasts import prefilter_by_batch
from skyherald.operators.catalog import read_catalog
from skyherald.operators.reports import IS_COMPLETE, MISSING_FIELD_REASON
from skyherald.schemas import ALERT_KEY, FEEDS, columns_of
from skyherald.session import run_concurrently
from skyherald.sources.inbox import without_end_marker
from skyherald.sources.scratch import materialize
from skyherald.sources.store import Store, Transaction
from skyherald.streaming.batches import close_batches, close_report_batches
from skyherald.streaming.runner import (
    checkpointed_writer,
    union_streams,
    select_stream_rows,
    transactional_writer,
)

LANDED_REPORTS = "landed_reports"
HELD_REPORTS = "held_reports"
HOLDS = "holds"

READING_WINDOW = timedelta(minutes=5)

# Reports derived from readings are tracked as a separate feed because they reuse the readings' seq values.
_FLAGGED_READINGS = "flagged_readings"


def land_reports(reports: DataFrame, store: Store) -> DataStreamWriter:
    """Write each report unchanged to its batch's staging partition, or to quarantine if incomplete."""
    classified = reports.selectExpr(
        "*",
        f"{MISSING_FIELD_REASON} AS reason",
        f"IF({IS_COMPLETE}, 'staging', 'quarantine') AS area",
        "unix_micros(batch_ts) AS batch",
    )
    writer = checkpointed_writer(classified, store, "land_reports").format("parquet")
    return writer.partitionBy("area", "batch").option(
        "path", store.folder_of(LANDED_REPORTS)
    )


def read_landed_reports(store: Store) -> DataFrame:
    """Read the reports committed by `land_reports`, including the `area` and `reason` columns."""
    schema = f"{FEEDS[names.STAGING]}, reason string, area string, batch bigint"
    return store.spark.read.schema(schema).parquet(store.folder_of(LANDED_REPORTS))


def merge_reports(reports: DataFrame, store: Store) -> DataStreamWriter:
    """Merge reports into the alerts table and log changes. State never expires and late rows are applied."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        close_report_batches(tx, batch_df).merge(tx)

    return transactional_writer(reports, store, "merge_reports", process_batch)


def merge_and_push(reports: DataFrame, store: Store) -> DataStreamWriter:
    """Merge each report batch, then update affected subscribers' timestamps, notify them and push alerts."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        merged = close_report_batches(tx, batch_df).merge(tx)
        ingest.publish_and_push(tx, merged, ingest.read_audience(tx))

    return transactional_writer(reports, store, "merge_and_push", process_batch)


def merge_and_push_with_toggles(
    reports: DataFrame, requests: DataFrame, store: Store
) -> DataStreamWriter:
    """Combine `merge_and_push` with toggle request handling, sharing alert and preference state.

    Requests are converted to events in seq order as they arrive. Each event is buffered until the report
    watermark reaches its timestamp, so batches and events are applied in event-time order: a toggle sends
    the alerts active at that time, and a batch uses the preferences in effect at that time. An event that
    arrives behind the watermark is applied immediately.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        closed_batches = close_report_batches(
            tx, select_stream_rows(batch_df, "report")
        )
        stored_audience = ingest.read_audience(tx)
        merged, (preferences, events) = run_concurrently(
            tx.spark,
            lambda: closed_batches.merge(tx),
            lambda: toggles.release_due_events(
                tx,
                materialize(select_stream_rows(batch_df, "request"), "requests"),
                closed_batches.frontier,
            ),
        )
        audience = replace(stored_audience, preferences=preferences)
        toggles.push_toggles(tx, events, audience, merged.versions)
        ingest.publish_and_push(tx, merged, audience, events)

    combined_stream = union_streams(report=reports, request=requests)
    return transactional_writer(
        combined_stream, store, "merge_and_push_with_toggles", process_batch
    )


def merge_readings(
    readings: DataFrame, store: Store, window: timedelta = READING_WINDOW
) -> DataStreamWriter:
    """Evaluate readings against their thresholds and merge each `window` as one batch.

    A late reading whose window has already been merged is applied just after that window.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        (batch_df, has_ended), catalog = without_end_marker(batch_df), read_catalog(tx)
        rejected = thresholds.get_rejected_readings(
            batch_df, catalog, need_payload=True
        )
        tx.append(names.quarantine_table("readings"), rejected)
        reports = (
            thresholds.flag_readings(batch_df.filter("payload IS NOT NULL"), catalog)
            .selectExpr("*", f"{window_end('received_at', window)} AS batch_ts")
            .selectExpr(*columns_of(names.STAGING))
        )
        close_batches(tx, reports, has_ended, _FLAGGED_READINGS).merge(tx)

    return transactional_writer(readings, store, "merge_readings", process_batch)


def hold_readings(
    readings: DataFrame, store: Store, hold_duration: timedelta = holds.DEFAULT_HOLD
) -> DataStreamWriter:
    """Apply holds to readings in arrival order, without waiting for late data.

    Redelivered readings are deduplicated. A new reading that arrives after a higher seq for the same
    key is quarantined as out of order.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.create(HOLDS, holds.STATE_SCHEMA)
        batch_df = receipts.claim_unprocessed_rows(tx, "readings", batch_df)
        catalog = read_catalog(tx)
        reports = thresholds.flag_readings(batch_df, catalog)
        state = prefilter_by_batch(tx.read(HOLDS), batch_df, ALERT_KEY)
        out_of_order = reports.join(state, ALERT_KEY).filter("seq <= last_seq")
        rejected = out_of_order.selectExpr(
            *batch_df.columns, "'out_of_order' AS reason"
        )
        tx.append(
            names.quarantine_table("readings"),
            thresholds.get_rejected_readings(batch_df, catalog).union(rejected),
        )
        held_reports = holds.apply_holds(
            reports, hold_duration, holds.ARRIVAL_ORDER, state
        )
        held_reports = tx.append(HELD_REPORTS, held_reports).result()
        tx.upsert(HOLDS, holds.get_latest_hold_state(held_reports), ALERT_KEY)

    return transactional_writer(readings, store, "hold_readings", process_batch)

"""Merge reports into the alerts table, notify affected subscribers, and push their alerts."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.jobs import clock, names, receipts
from skyherald.operators import fanout, merge, notifications, pushes
from skyherald.operators.broadcasts import is_large, prefilter_by_batch
from skyherald.operators.catalog import read_catalog
from skyherald.operators.fanout import Audience
from skyherald.operators.ids import fill_missing_ids
from skyherald.operators.reports import (
    get_rejected_reports,
    usable_reports,
    get_latest_reports,
)
from skyherald.operators.shards import find_hot_subscriptions
from skyherald.schemas import ALERT_KEY, SCHEMAS
from skyherald.sources.scratch import materialize
from skyherald.sources.store import Step, Transaction
from skyherald.sources.tables import TableReader, literal_table

_BATCH_WATERMARK_KEY = "merged_batches"
_MAX_ALERT_ID_KEY = "alert_ids"


class ReportBounds(NamedTuple):
    """The seq range of a set of reports, and the time in microseconds of the latest batch with a valid one."""

    first_seq: int | None
    last_seq: int | None
    newest_batch: int | None


@dataclass(frozen=True)
class MergeResult:
    """A merge's input `reports`, the alerts snapshot `before` it, and its `merge.link_changes` output.

    `merged_at` is the timestamp of a single-batch merge, or None if each change has its own batch timestamp.
    """

    reports: DataFrame
    before: DataFrame
    changes: DataFrame
    merged_at: datetime | None = None

    @cached_property
    def versions(self) -> DataFrame:
        return merge.build_version_history(self.before, self.changes)


def read_audience(reader: TableReader) -> Audience:
    return Audience(
        reader.read(names.TARGETS),
        reader.read(names.USER_SUBSCRIPTIONS),
        reader.read(names.PREFERENCES),
    )


def stage_reports(tx: Transaction, reports: DataFrame) -> None:
    """Insert reports, including duplicates, into the staging table for `merge_staged` to process."""
    tx.insert(names.STAGING, reports)


def merge_staged(
    tx: Transaction, now: datetime | None = None, *, refresh_payload: bool = False
) -> MergeResult:
    """Merge all staged reports as a single batch and truncate the staging table."""
    staged = tx.read(names.STAGING)
    tx.clear(names.STAGING)
    return merge_burst(tx, staged, now, refresh_payload=refresh_payload)


def merge_burst(
    tx: Transaction,
    reports: DataFrame,
    now: datetime | None = None,
    *,
    refresh_payload: bool = False,
) -> MergeResult:
    """Merge `reports` as a single batch at `now` (default: the store's clock), quarantining invalid ones."""
    now = clock.resolve_timestamp(tx, now)
    alerts = _read_alerts(tx)
    catalog = read_catalog(tx)
    tx.append(names.quarantine_table("reports"), get_rejected_reports(reports, catalog))
    latest_reports = get_latest_reports(reports, catalog, per_batch=False)
    candidate_alerts = prefilter_by_batch(alerts, reports, ALERT_KEY)
    classified = merge.classify_single_batch(
        latest_reports, candidate_alerts, now, refresh_payload=refresh_payload
    )
    return MergeResult(
        reports,
        alerts,
        _upsert_changes(
            tx,
            alerts,
            merge.link_single_batch_changes(merge.extract_changes(classified)),
        ),
        now,
    )


def merge_batches(
    tx: Transaction,
    reports: DataFrame,
    *,
    feed: str = "reports",
    refresh_payload: bool = False,
    extent: ReportBounds | None = None,
) -> MergeResult:
    """Merge `reports` in a single pass, applying one batch per `batch_ts` in chronological order.

    Reports redelivered by this `feed` are quarantined because they would overwrite newer state. Late
    reports (new, but at or before the batch watermark) form a batch just after the watermark, so they
    are ahead of the cursors set by earlier batches. Passing a precomputed `extent` avoids two scans.
    """
    alerts = _read_alerts(tx)
    catalog = read_catalog(tx)
    input_reports = reports
    seq_range = (extent.first_seq, extent.last_seq) if extent else None
    reports = receipts.claim_unprocessed_rows(
        tx, feed, input_reports, quarantine_repeats=True, seq_range=seq_range
    )
    extent = extent if reports is input_reports else None
    tx.append(names.quarantine_table("reports"), get_rejected_reports(reports, catalog))
    if (watermark := get_last_batch_time(tx)) is not None:
        reports = reports.withColumn(
            "batch_ts", F.expr(f"greatest(batch_ts, timestamp_micros({watermark + 1}))")
        )
    if extent:
        latest_batch_micros = extent.newest_batch
    else:
        latest_batch_micros = (
            usable_reports(reports, catalog)
            .selectExpr("unix_micros(max(batch_ts))")
            .first()[0]
        )
    if latest_batch_micros is not None:
        tx.mark_done(
            Step(
                _BATCH_WATERMARK_KEY,
                (
                    latest_batch_micros
                    if watermark is None
                    else max(latest_batch_micros, watermark + 1)
                ),
            )
        )
    latest_reports = get_latest_reports(reports, catalog)
    candidate_alerts = prefilter_by_batch(alerts, reports, ALERT_KEY)
    classified = merge.classify_batches(
        latest_reports, candidate_alerts, refresh_payload=refresh_payload
    )
    return MergeResult(
        reports,
        alerts,
        _upsert_changes(
            tx, alerts, merge.link_changes(merge.extract_changes(classified))
        ),
    )


def get_last_batch_time(tx: Transaction) -> int | None:
    """Return the `merge_batches` watermark: the time in microseconds of the last batch with a valid report."""
    return tx.last_step(_BATCH_WATERMARK_KEY)


def mark_triggered(tx: Transaction, affected: DataFrame) -> None:
    """Set alerts_triggered_at on the affected user subscriptions only."""
    tx.upsert(names.USER_SUBSCRIPTIONS, fanout.mark_triggered(affected), ["id"])


def notify_subscribers(tx: Transaction, affected: DataFrame) -> None:
    """Publish the affected user subscription ids to the alert channel; send nothing if there are none."""
    tx.append(names.ALERT_MESSAGES, notifications.build_alert_messages(affected))


def publish_merge(tx: Transaction, merge_result: MergeResult) -> None:
    """Mark the subscribers affected by a merge as triggered and notify them, leaving pushes to a consumer."""
    audience = read_audience(tx).around_changes(merge_result.changes)
    affected = materialize(
        fanout.find_affected_listeners(merge_result.changes, audience), "affected"
    )
    mark_triggered(tx, affected)
    notify_subscribers(tx, affected)


def publish_and_push(
    tx: Transaction,
    merge_result: MergeResult,
    audience: Audience,
    preference_events: DataFrame | None = None,
) -> DataFrame:
    """Publish as in `publish_merge`, write the pushes, then advance the cursors. Return the affected listeners.

    The merge, pushes and cursor updates are committed atomically.
    `preference_events` are preference changes that take effect between the batches of `merge_result`.
    """
    audience = audience.around_changes(merge_result.changes)
    listeners = fanout.find_affected_listeners(
        merge_result.changes, audience, preference_events
    )
    affected = materialize(
        (
            pushes.with_previous_batch(listeners)
            if merge_result.merged_at is None
            else listeners
        ),
        "affected",
    )
    notify_subscribers(tx, affected)
    candidate_alerts = audience.past_oldest_cursor(
        merge_result.before, affected if merge_result.merged_at is None else None
    )
    versions = merge.build_version_history(candidate_alerts, merge_result.changes)
    if merge_result.merged_at is None:
        fetches = pushes.build_batch_fetches(affected, versions, audience)
        hot_subscriptions = find_hot_subscriptions(affected)
    else:
        fetches = pushes.build_fetches_at(affected, merge_result.merged_at)
        hot_subscriptions = None
    outbox_write = tx.append(
        names.OUTBOX,
        pushes.build_fetch_pushes(
            fetches, versions, audience, crowded=hot_subscriptions
        ),
    )
    tx.upsert(
        names.USER_SUBSCRIPTIONS,
        pushes.mark_triggered_and_pushed(affected, outbox_write.result()),
        ["id"],
    )
    return affected.select(*listeners.columns)


def _read_alerts(tx: Transaction) -> DataFrame:
    tx.create(names.ALERTS, SCHEMAS[names.ALERTS])
    return tx.read(names.ALERTS)


def _upsert_changes(
    tx: Transaction, alerts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Assign new alerts ids unused by any live or archived alert, then log and upsert the changes.

    Once the table is too large to scan for the max id on every merge, that id is stored with the commit.
    """
    if (max_id := tx.last_step(_MAX_ALERT_ID_KEY)) is not None:
        used_ids = literal_table(tx.spark, [(max_id,)], "id bigint")
    else:
        used_ids = (
            alerts.unionByName(tx.read(names.ALERT_ARCHIVE))
            if tx.has(names.ALERT_ARCHIVE)
            else alerts
        )
    logged_changes = tx.append(
        names.ALERT_CHANGES, fill_missing_ids(changes, ALERT_KEY, used_ids)
    ).result()
    tx.upsert(names.ALERTS, merge.build_alert_upserts(logged_changes), ALERT_KEY)
    if max_id is not None or is_large(used_ids):
        all_ids = used_ids.select("id").union(logged_changes.select("id"))
        tx.mark_done(
            Step(_MAX_ALERT_ID_KEY, all_ids.selectExpr("nvl(max(id), 0)").first()[0])
        )
    return logged_changes

"""Batch plans that derive alert state from readings and staged reports."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyherald.functions.literals import timestamp_literal
from skyherald.functions.times import shifted
from skyherald.jobs import ingest, names, setup, upkeep
from skyherald.operators import holds, merge, reports, thresholds
from skyherald.operators.catalog import read_catalog
from skyherald.operators.constraints import Constraint
from skyherald.plans.common import (
    FEEDS_END_AT,
    SNAPSHOT_AT,
    classify_staged_batches,
    open_seeded_store,
    open_store,
    overwrite_and_read,
    load_targets,
)
from skyherald.schemas import STORED_TABLES
from skyherald.sources.store import Transaction
from skyherald.sources.tables import TableFolder


def evaluate_thresholds(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Convert readings to on/off reports by threshold and direction, and quarantine invalid readings."""
    tables = TableFolder(spark, data_dir)
    readings = tables.read(names.READINGS)
    catalog = read_catalog(tables)
    overwrite_and_read(
        names.quarantine_table("recorded_readings"),
        thresholds.get_rejected_readings(readings, catalog),
        out_dir,
    )
    return thresholds.evaluate_thresholds(readings, catalog).selectExpr(
        "seq",
        "condition_id",
        "target_id",
        "target_type",
        "value",
        "is_on",
        "payload",
        "received_at",
    )


def hold_alerts(
    spark: SparkSession, data_dir: str, *, hold: timedelta = holds.DEFAULT_HOLD
) -> DataFrame:
    """Suppress flapping by keeping a key on for `hold` after a threshold breach, in event-time order."""
    tables = TableFolder(spark, data_dir)
    flagged = thresholds.flag_readings(
        tables.read(names.READINGS), read_catalog(tables)
    )
    return holds.apply_holds(flagged, hold).selectExpr(
        "* EXCEPT (held_until)", f"{shifted('held_until', -hold)} AS held_since"
    )


def validate_observations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split staged reports into valid and quarantine tables, and return the rejections with row counts."""
    tables = TableFolder(spark, data_dir)
    staged = tables.read(names.STAGING)
    catalog = read_catalog(tables)

    def split_reports(tx: Transaction) -> None:
        tx.replace(
            "valid_reports",
            reports.usable_reports(staged, catalog).select(*staged.columns),
        )
        tx.replace(
            names.quarantine_table("staged_reports"),
            reports.get_rejected_reports(staged, catalog),
        )

    store = open_store(spark, out_dir)
    store.run(split_reports)
    return (
        store.read(names.quarantine_table("staged_reports"))
        .groupBy("seq", "batch_ts", "condition_id", "target_id", "reason")
        .agg(F.expr("count(*) AS copies"))
    )


def latest_observations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compact the staging log to the latest report per batch and key, as a merge would."""
    tables = TableFolder(spark, data_dir)
    latest_reports = reports.get_latest_reports(
        tables.read(names.STAGING), read_catalog(tables), reports="count(DISTINCT seq)"
    ).selectExpr(
        "batch_ts",
        "condition_id",
        "target_id",
        "target_type",
        "seq",
        "is_on",
        "payload",
        "received_at",
        "reports",
    )
    return overwrite_and_read(
        "compacted_reports", latest_reports, out_dir, by_batch=True
    )


def preview_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a single-batch merge of the staged reports and return its inserts and state transitions."""
    tables = TableFolder(spark, data_dir)
    staged = tables.read(names.STAGING)
    latest_reports = reports.get_latest_reports(
        staged, read_catalog(tables), per_batch=False
    )
    classified = merge.classify_single_batch(
        latest_reports, tables.read(names.ALERTS), FEEDS_END_AT
    )
    return classified.filter("change_type IS NOT NULL").selectExpr(
        "condition_id",
        "target_id",
        "change_type",
        "id AS alert_id",
        "target_type",
        "is_on",
        "received_at",
        "payload",
        "staged_payload",
    )


def merge_staged_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = FEEDS_END_AT,
    as_of: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the staged reports as a single batch, then timestamp and notify the affected subscribers."""
    tables = TableFolder(spark, data_dir)

    def merge_and_publish(tx: Transaction) -> None:
        setup.rebuild_targets(tx, as_of)
        ingest.publish_merge(tx, ingest.merge_staged(tx, now))

    store = open_seeded_store(tables, out_dir, only=[*STORED_TABLES, names.STAGING])
    store.run(merge_and_publish)
    return store.read(names.ALERTS)


def replay_alert_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill the change log of all staged batches in one pass, as if merged sequentially."""
    classified = classify_staged_batches(
        TableFolder(spark, data_dir), with_payloads=True
    )
    return overwrite_and_read(
        "replayed_changes",
        merge.extract_changes(classified).drop("id"),
        out_dir,
        by_batch=True,
    )


def alerts_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = SNAPSHOT_AT + timedelta(hours=1),
) -> DataFrame:
    """Reconstruct point-in-time alert state from the batches up to `moment`, for incident review."""
    tables = TableFolder(spark, data_dir)
    alerts = tables.read(names.ALERTS)
    staged = tables.read(names.STAGING).filter(
        f"batch_ts <= {timestamp_literal(moment)}"
    )
    classified = merge.classify_batches(
        reports.get_latest_reports(staged, read_catalog(tables)), alerts
    )
    return merge.apply_changes(alerts, merge.extract_changes(classified)).drop("id")


def backfill_alerts_fresh_payload(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill alerts from all staged batches, refreshing the payload on each state transition."""
    tables = TableFolder(spark, data_dir)

    def backfill(tx: Transaction) -> None:
        ingest.merge_batches(tx, tables.read(names.STAGING), refresh_payload=True)
        tx.compact(names.ALERTS)

    store = open_seeded_store(tables, out_dir)
    store.run(backfill)
    return store.read(names.ALERTS)


def archive_unwatched_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_AT,
    older_than: timedelta = timedelta(hours=1),
    out_dir: str | None = None,
) -> DataFrame:
    """Archive old alerts that no subscription covers, to keep the alerts table small."""
    store = open_seeded_store(TableFolder(spark, data_dir), out_dir)
    store.run(
        lambda tx: upkeep.archive_unwatched(tx, load_targets(tx, now), now - older_than)
    )
    return store.read(names.ALERT_ARCHIVE)


def audit_table_constraints(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Constraint] = upkeep.FOREIGN_KEY_AND_ENUM_CONSTRAINTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Check foreign key and enum constraints across the tables and feeds, and write out the violations."""
    tables = TableFolder(spark, data_dir)
    return open_store(spark, out_dir).run(
        lambda tx: upkeep.audit_constraints(tx, tables, rules)
    )


def audit_table_keys(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Check unique keys and required columns in all tables, and that rows sharing a `seq` are identical."""
    return audit_table_constraints(
        spark, data_dir, rules=upkeep.UNIQUE_CONSTRAINTS, out_dir=out_dir
    )

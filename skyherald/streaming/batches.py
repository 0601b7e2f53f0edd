"""Buffering of incomplete report batches, so that results do not depend on micro-batch boundaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.jobs import ingest
from skyherald.operators.catalog import read_catalog
from skyherald.operators.reports import IS_COMPLETE
from skyherald.sources.inbox import is_end_marker
from skyherald.sources.scratch import materialize
from skyherald.sources.store import Transaction

_NEVER, _FOREVER = -(2**62), 2**62


@dataclass(frozen=True)
class ClosedBatches:
    """The unmerged `reports` of all batches before `frontier`, a watermark in epoch microseconds."""

    reports: DataFrame
    frontier: int
    feed: str
    extent: ingest.ReportBounds

    def merge(self, tx: Transaction) -> ingest.MergeResult:
        return ingest.merge_batches(
            tx, self.reports, feed=self.feed, extent=self.extent
        )


def close_report_batches(tx: Transaction, batch_df: DataFrame) -> ClosedBatches:
    """Add a micro-batch from the report feed to the buffer and release the complete batches."""
    return close_batches(tx, batch_df, has_ended=False)


def close_batches(
    tx: Transaction, reports: DataFrame, has_ended: bool, feed: str = "reports"
) -> ClosedBatches:
    """Return the complete batches and buffer the rest.

    A batch is complete once the feed `has_ended`, sends an end marker or advances to a later batch.
    The watermark comes from the last valid report to arrive, so a row with a far-future timestamp
    stays buffered until the feed catches up, and an invalid row never advances the watermark.
    """
    buffer_table = f"open_batches/{feed}"
    last_batch_time = ingest.get_last_batch_time(tx)
    watermark = _NEVER if last_batch_time is None else last_batch_time + 1
    rows = reports.selectExpr(
        "*", "true AS is_new", f"{is_end_marker(reports)} AS is_marker"
    )
    if tx.has(buffer_table):
        rows = rows.unionByName(tx.read(buffer_table), allowMissingColumns=True)
    batch_stats = materialize(_collect_batch_stats(rows, read_catalog(tx)), "batches")
    watermark_expr = f"nvl(max_by(batch, last_arrival) FILTER (WHERE batch >= {watermark}), {watermark})"
    watermark, has_end_marker = batch_stats.selectExpr(
        watermark_expr, "bool_or(has_marker)"
    ).first()
    if has_ended or has_end_marker:
        watermark = _FOREVER
    *bounds, open_count = batch_stats.selectExpr(
        f"min(first_seq) FILTER (WHERE batch < {watermark})",
        f"max(last_seq) FILTER (WHERE batch < {watermark})",
        f"max(batch) FILTER (WHERE batch < {watermark} AND has_usable)",
        f"count_if(batch >= {watermark})",
    ).first()
    reports = rows.select(*reports.columns)
    tx.replace(
        buffer_table,
        (
            reports.filter(f"unix_micros(batch_ts) >= {watermark}")
            if open_count
            else reports.limit(0)
        ),
    )
    return ClosedBatches(
        reports.filter(f"unix_micros(batch_ts) < {watermark}"),
        watermark,
        feed,
        ingest.ReportBounds(*bounds),
    )


def _collect_batch_stats(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute all per-batch statistics in one pass, since each pass rescans the entire micro-batch."""
    is_valid = f"{IS_COMPLETE} AND is_known"
    return (
        df.join(
            catalog.selectExpr("condition_id", "true AS is_known"),
            "condition_id",
            "left",
        )
        .groupBy(F.expr("unix_micros(batch_ts) AS batch"))
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.expr(f"max(seq) FILTER (WHERE is_new AND {is_valid}) AS last_arrival"),
            F.expr(f"bool_or({is_valid}) AS has_usable"),
            F.expr("bool_or(is_marker) AS has_marker"),
        )
    )

"""Escalation of severe alerts that stay active for too long.

The merge emits nothing for an unchanged alert, so it would otherwise never be reported again.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyherald.functions.times import to_micros, shifted
from skyherald.jobs import ingest
from skyherald.operators.catalog import read_catalog
from skyherald.sources.store import Step, Store, Transaction
from skyherald.streaming.batches import close_report_batches
from skyherald.streaming.runner import transactional_writer

ESCALATIONS = "escalations"

_ESCALATION_WATERMARK_KEY = "escalated_up_to"


def merge_and_escalate(
    reports: DataFrame, store: Store, timeout: timedelta, min_severity: int
) -> DataStreamWriter:
    """Merge reports and record one escalation for each raised alert not cleared within `timeout`.

    This includes alerts that were active before the stream started. Event time advances with every
    merged batch, even one with no changes, and the alerts table is the only state. The scan skips
    alerts that were already due in the previous micro-batch.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        merged = close_report_batches(tx, batch_df).merge(tx)
        watermark = tx.last_step(_ESCALATION_WATERMARK_KEY)
        now = ingest.get_last_batch_time(tx)
        severe_conditions = read_catalog(tx).filter(f"severity >= {min_severity}")
        raised_alerts = merged.versions.filter("is_on").join(
            severe_conditions, "condition_id", "left_semi"
        )
        overdue = raised_alerts.selectExpr(
            "*", f"{shifted('updated_at', timeout)} AS due_at"
        ).filter(
            "false"
            if now is None
            else f"nvl(valid_to, timestamp_micros({now})) > due_at"
        )
        if watermark is not None:
            overdue = overdue.filter(
                f"updated_at >= timestamp_micros({watermark - to_micros(timeout)})"
            )
        if now is not None:
            tx.mark_done(Step(_ESCALATION_WATERMARK_KEY, now))
        columns = ("condition_id", "target_id", "updated_at AS raised_at", "due_at")
        tx.append(ESCALATIONS, overdue.selectExpr(*columns))

    return transactional_writer(reports, store, "merge_and_escalate", process_batch)

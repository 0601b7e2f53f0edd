"""Validate on/off reports and deduplicate them to one row per key for merging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.schemas import ALERT_KEY

IS_COMPLETE = (
    "condition_id IS NOT NULL AND target_id IS NOT NULL AND payload IS NOT NULL"
)

# Rejection reason for the first missing required field; null if the report is complete.
MISSING_FIELD_REASON = """CASE
    WHEN condition_id IS NULL THEN 'null_condition'
    WHEN target_id IS NULL THEN 'null_target'
    WHEN payload IS NULL THEN 'null_payload' END"""


def with_target_type(
    reports: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `target_type` of each report's condition; by default, drop unknown conditions."""
    return reports.join(
        catalog.selectExpr("condition_id", "target_type"), "condition_id", how
    )


def usable_reports(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return complete reports for known conditions with their `target_type`, keeping duplicates."""
    return with_target_type(reports.filter(IS_COMPLETE), catalog)


def get_rejected_reports(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return invalid reports with all their columns and the first matching rejection `reason`."""
    is_unknown = "condition_id IS NOT NULL AND target_type IS NULL"
    reason = f"IF({is_unknown}, 'unknown_condition', {MISSING_FIELD_REASON}) AS reason"
    validated = with_target_type(reports, catalog, "left").selectExpr(
        *reports.columns, reason
    )
    return validated.filter("reason IS NOT NULL")


def get_latest_reports(
    reports: DataFrame,
    catalog: DataFrame,
    /,
    *,
    per_batch: bool = True,
    **extra_aggs: str,
) -> DataFrame:
    """Return the latest valid report per key (and batch, if `per_batch`), breaking ties by highest seq.

    `extra_aggs` are additional aggregates over each group's reports. Unlike a window, an aggregation
    reduces even a hot key to one row per task before the shuffle. The hash is the first grouping
    column because Spark's sort compares a fixed-width prefix before comparing full rows.
    """
    group_keys = [*ALERT_KEY, "batch_ts"] if per_batch else ALERT_KEY
    latest_reports = (
        reports.filter(IS_COMPLETE)
        .groupBy(F.xxhash64(*group_keys), *group_keys)
        .agg(
            F.expr("max(struct(received_at, seq, is_on, payload)) AS newest"),
            *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in extra_aggs.items()),
        )
        .selectExpr(*group_keys, "newest.*", *extra_aggs)
    )
    return with_target_type(latest_reports, catalog)


def strip_payloads(reports: DataFrame) -> DataFrame:
    """Return complete reports with empty payloads, to avoid sorting and shuffling unused data."""
    return reports.filter(IS_COMPLETE).selectExpr("* EXCEPT (payload)", "'' AS payload")

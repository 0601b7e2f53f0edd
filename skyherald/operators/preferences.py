"""Apply users' on, off and flip requests to their per-condition preferences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.literals import is_in
from skyherald.operators.broadcasts import prefilter_by_batch
from skyherald.operators.sequences import (
    Sequences,
    last_non_null,
    slices_needed,
    running_sum,
)

_IS_KNOWN_REQUEST = is_in("request", ("on", "off", "flip"))
_IS_WELL_FORMED = f"preference_id IS NOT NULL AND {_IS_KNOWN_REQUEST}"


def derive_preference_events(requests: DataFrame, preferences: DataFrame) -> DataFrame:
    """Return one event per request that changes its preference, applying deduplicated requests in seq order.

    No request needs the result of the previous one. A preference's value is the last explicit on or off,
    negated by each later flip, so two running aggregates give its value before every request. Requests
    at or below a preference's `last_seq` are skipped as out of order; `get_rejected_requests` returns them.
    """
    valid_requests = requests.filter(_IS_WELL_FORMED)
    stored = preferences.selectExpr(
        "id AS preference_id",
        "user_subscription_id",
        "condition_id",
        "is_on AS stored_on",
        "last_seq",
    )
    new_requests = (
        valid_requests.distinct()
        .join(stored, "preference_id")
        .filter("nvl(seq > last_seq, true)")
    )
    slices = slices_needed(valid_requests, ["preference_id"])

    is_negated = "(nvl(flips, 0) % 2 = 1)"
    value_without_flips = (
        f"IF(request = 'flip', NULL, (request = 'on') != {is_negated})"
    )
    return (
        Sequences.of(new_requests, ["preference_id"], ["seq"], slices)
        .look_back(flips=running_sum("int(request = 'flip')"))
        .look_back(last_set=last_non_null(value_without_flips))
        .result()
        .selectExpr("*", f"nvl(last_set, stored_on) != {is_negated} AS was_on")
        .filter("request = 'flip' OR (request = 'on') != was_on")
        .selectExpr(
            "seq",
            "preference_id",
            "user_subscription_id",
            "condition_id",
            "NOT was_on AS is_on",
            "changed_at",
        )
    )


def diff_preference_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Derive change events by comparing two snapshots of an externally updated preferences table.

    Only a change to `is_on` produces an event; inserted and deleted rows are ignored.
    """
    joined = after.join(before.selectExpr("id", "is_on AS was_on"), "id")
    return joined.filter("is_on != was_on").selectExpr(
        "id AS seq",
        "id AS preference_id",
        "user_subscription_id",
        "condition_id",
        "is_on",
        "last_changed_at AS changed_at",
    )


def build_preference_upserts(events: DataFrame) -> DataFrame:
    """Build the preference rows to upsert from each preference's latest event."""
    return events.groupBy(
        F.expr("preference_id AS id"), "user_subscription_id", "condition_id"
    ).agg(
        F.expr("max_by(is_on, seq) AS is_on"),
        F.expr("max_by(changed_at, seq) AS last_changed_at"),
        F.expr("max(seq) AS last_seq"),
    )


def get_rejected_requests(requests: DataFrame, preferences: DataFrame) -> DataFrame:
    """Return the requests that cannot be applied, with their original columns and the first matching `reason`."""
    malformed = requests.filter(f"NOT nvl({_IS_WELL_FORMED}, false)").selectExpr(
        "*", "IF(preference_id IS NULL, 'null_preference', 'unknown_request') AS reason"
    )
    stored = preferences.selectExpr(
        "id AS preference_id", "last_seq", "true AS is_known"
    )
    reason_expr = "CASE WHEN is_known IS NULL THEN 'unknown_preference' WHEN seq <= last_seq THEN 'out_of_order' END"
    classified = (
        requests.filter(_IS_WELL_FORMED)
        .join(
            prefilter_by_batch(stored, requests, ["preference_id"]),
            "preference_id",
            "left",
        )
        .selectExpr(*requests.columns, f"{reason_expr} AS reason")
    )
    return malformed.union(classified.filter("reason IS NOT NULL"))


def apply_overrides(preferences: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return `preferences` with `is_on` replaced wherever `overrides` (id, is_on) provides a value."""
    joined = preferences.join(
        overrides.selectExpr("id", "is_on AS instead"), "id", "left"
    )
    return joined.withColumn("is_on", F.nvl("instead", "is_on")).drop("instead")

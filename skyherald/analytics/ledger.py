"""Alert delivery history per follower, derived solely from the outbox."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.operators.sequences import (
    Sequences,
    last_non_null,
    slices_needed,
    running_sum,
)
from skyherald.sources.scratch import materialize

_SENT_ALERTS_SCHEMA = (
    "array<struct<condition_id: bigint, target_id: bigint, is_on: boolean>>"
)
_LEDGER_KEY = ["user_subscription_id", "condition_id", "target_id"]
_SENDING_ORDER = ["push_ts", "is_batch", "seq"]


def build_delivery_ledger(outbox: DataFrame) -> DataFrame:
    """Return delivery counts and times, unchanged resends and the last state per follower and alert.

    `outbox` requires kind, push_ts, seq, user_subscription_id and alerts_json. When timestamps tie,
    toggle pushes sort before the batch push, ordered by seq.
    """
    deliveries = outbox.selectExpr(
        "user_subscription_id",
        "push_ts",
        "kind != 'toggle' AS is_batch",
        "seq",
        f"inline(from_json(alerts_json, '{_SENT_ALERTS_SCHEMA}'))",
    )
    # An alert appears at most once per push, so only a follower with very many pushes can have a hot key.
    if slices_needed(outbox, ["user_subscription_id"]) == 1:
        histories = Sequences.of(deliveries, _LEDGER_KEY, _SENDING_ORDER, slices=1)
    else:
        histories = Sequences.of(
            materialize(deliveries, "sendings"), _LEDGER_KEY, _SENDING_ORDER
        )
    return (
        histories.look_back(
            was_on=last_non_null("is_on"), sent_before=running_sum("1L")
        )
        .result()
        .groupBy(_LEDGER_KEY)
        .agg(
            F.expr("count(*) AS times_sent"),
            F.expr("count_if(NOT is_batch) AS toggle_sent"),
            F.expr("count_if(is_on = was_on) AS repeats"),
            F.expr("min(push_ts) AS first_sent_at"),
            F.expr("max(push_ts) AS last_sent_at"),
            F.expr("max_by(is_on, nvl(sent_before, 0)) AS shown_on"),
        )
    )

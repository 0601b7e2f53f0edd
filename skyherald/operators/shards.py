"""Salt the many-to-many join between a subscription's recipients and its alerts.

Adaptive query execution detects join skew by input size, so it misses a subscription whose two
modest inputs multiply into a large output. This module hashes recipients into shards and replicates
the alerts to each. Joining on the subscription and `SHARD` gives exactly the rows of the unsalted join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.times import seconds_between
from skyherald.operators.broadcasts import materialize_and_broadcast_if_small, shared
from skyherald.session import shuffle_partitions
from skyherald.sources.scratch import materialize

SHARD = "shard"

# Approximate per-shard limits on recipients and on (recipient, target) pairs.
RECIPIENTS_PER_SHARD = 256
PAIRS_PER_SHARD = 250_000

# Cursor lags within a cohort of fetches differ by at most this factor.
_LAG_FACTOR = 8
_MAX_TIERS = 16

# A cohort's shard ids start at cohort * _MAX_SHARDS.
_MAX_SHARDS = 2**20


def shard_evenly(
    recipients: DataFrame, alerts: DataFrame, targets: DataFrame, recipient_key: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each recipient a `SHARD` and replicate `alerts` to every shard of their subscription."""
    return _shard_cohorts(
        recipients.selectExpr("*", "0L AS cohort"), alerts, targets, recipient_key
    )


def find_hot_subscriptions(recipients: DataFrame) -> DataFrame:
    """Return the subscriptions with more `recipients` than fit in one shard."""
    counts = recipients.groupBy("subscription_id").count()
    return materialize_and_broadcast_if_small(
        counts.filter(f"count > {RECIPIENTS_PER_SHARD}").select("subscription_id")
    )


def shard_by_lag(
    fetches: DataFrame,
    alerts: DataFrame,
    targets: DataFrame,
    hot_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Shard fetches and alert versions like `shard_evenly`, within cohorts that cover similar time ranges.

    Each cohort receives only the alerts in its time range. This keeps one follower with a year-old cursor
    from making all the others scan a year of alerts, and one batch from scanning another's alerts.
    If `hot_keys` lists the hot subscriptions, every other subscription uses a single cohort: scanning
    an alert for its few fetches is cheaper than replicating the alert per time range.
    """
    tier = f"floor(log({_LAG_FACTOR}, greatest({seconds_between('cursor', 'push_ts')}, 1)))"
    period = f"unix_seconds(push_ts) DIV bigint(pow({_LAG_FACTOR}, {tier} + 1))"
    cohort_fetches = fetches.selectExpr(
        "*", f"{period} * {_MAX_TIERS} + {tier} AS cohort"
    )
    if hot_keys is not None:
        flagged = cohort_fetches.join(
            hot_keys.selectExpr("subscription_id", "true AS is_crowded"),
            "subscription_id",
            "left",
        )
        cohort_fetches = flagged.selectExpr(
            *fetches.columns, "IF(is_crowded, cohort, 0L) AS cohort"
        )
    return _shard_cohorts(
        cohort_fetches,
        alerts,
        targets,
        "user_subscription_id, push_ts",
        totals=["min(cursor) AS oldest_cursor", "max(push_ts) AS last_push_ts"],
        is_needed="updated_at > oldest_cursor AND nvl(valid_from <= last_push_ts, true)",
        store_cohorts=hot_keys is not None,
    )


def pair(
    recipients: DataFrame, alerts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Sort-merge join the sharded recipients and alerts.

    Broadcasting one side would concentrate the join output in the few tasks that read the other.
    """
    return recipients.hint("merge").join(alerts, [*join_keys, SHARD])


def join_copartitioned(
    recipients: DataFrame, alerts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Co-partition both sides and join with `pair`, so grouping the result by recipient needs no shuffle."""
    num_partitions = shuffle_partitions(recipients.sparkSession)
    return pair(
        *(
            df.repartition(num_partitions, *join_keys, SHARD)
            for df in (recipients, alerts)
        ),
        join_keys,
    )


def _shard_cohorts(
    recipients: DataFrame,
    alerts: DataFrame,
    targets: DataFrame,
    recipient_key: str,
    totals: Sequence[str] = (),
    is_needed: str = "true",
    store_cohorts: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Shard each `cohort` of a subscription.

    `is_needed` is a SQL predicate on alerts that may reference the cohort aggregates in `totals`.
    `store_cohorts` materializes the cohorts so that Spark knows their size and, if they are small,
    can join them to both sides without a shuffle.
    """
    cohort_keys = ["subscription_id", "cohort"]
    desired_shards = f"ceil(members * greatest(1 / {RECIPIENTS_PER_SHARD}, watched / {PAIRS_PER_SHARD}))"
    shard_limit = min(_MAX_SHARDS, 4 * shuffle_partitions(recipients.sparkSession))
    cohort_stats = (
        recipients.groupBy(*cohort_keys)
        .agg(*map(F.expr, ["count(*) AS members", *totals]))
        .join(
            targets.groupBy("subscription_id").agg(F.expr("count(*) AS watched")),
            "subscription_id",
        )
        .selectExpr("*", f"least({desired_shards}, members, {shard_limit}) AS shards")
    )
    cohorts = (materialize if store_cohorts else shared)(cohort_stats, "cohorts")
    multi_shard_cohorts = cohorts.filter("shards > 1").select(*cohort_keys, "shards")
    if cohorts is not cohort_stats:
        # Spark estimates this subset at the size of all materialized cohorts, and would otherwise
        # shuffle every recipient for the join.
        multi_shard_cohorts = materialize_and_broadcast_if_small(multi_shard_cohorts)
    first_shard = f"cohort * {_MAX_SHARDS}"
    sharded_recipients = recipients.join(
        multi_shard_cohorts, cohort_keys, "left"
    ).selectExpr(
        *recipients.columns,
        f"{first_shard} + nvl(pmod(xxhash64({recipient_key}), shards), 0) AS {SHARD}",
    )
    replicated_alerts = (
        alerts.join(cohorts, "subscription_id")
        .filter(is_needed)
        .selectExpr(
            *alerts.columns,
            f"explode(sequence({first_shard}, {first_shard} + shards - 1)) AS {SHARD}",
        )
    )
    return sharded_recipients, replicated_alerts

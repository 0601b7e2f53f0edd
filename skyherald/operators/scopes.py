"""Resolve the flights and targets that subscriptions watch.

A scope is a subscription's selection of flights. Each flight in it yields three targets: the flight,
its source airport and its destination airport.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyherald.functions.literals import timestamp_literal, is_in, text
from skyherald.functions.times import shifted
from skyherald.operators.flights import active_flights, is_active
from skyherald.schemas import DESTINATION_AIRPORT, FLIGHT, SOURCE_AIRPORT, TARGET_KEY

# Maps each target type to the scope column that holds its id.
TARGET_COLUMNS = {
    FLIGHT: "flight_id",
    SOURCE_AIRPORT: "source_airport_id",
    DESTINATION_AIRPORT: "destination_airport_id",
}
SUBSCRIPTION_TARGET_KEY = ["subscription_id", "target_type", "target_id"]


@dataclass(frozen=True)
class Scope:
    """A user-defined selection of flights.

    Selects the rows of `view` (a view name or a DataFrame) that match the SQL predicate `where`.
    The default source is the flight schedule. `watchers` are SQL expressions for the ids of the
    subscriptions that watch a row: an airport column, or a constant for a single-subscription scope.
    Both `where` and `watchers` may reference `as_of`, the time for which targets are built.
    """

    name: str
    where: str = "true"
    watchers: Sequence[str] = ("destination_airport_id",)
    view: str | DataFrame | None = None


STANDARD_SCOPE = Scope("standard", is_active("as_of"))

# Scopes that an airport's operations desk follows in addition to its inbound flights.
AIRPORT_DESK_SCOPES = (
    Scope("departures", is_active("as_of"), watchers=["source_airport_id"]),
    Scope(
        "disrupted",
        "status IN ('delayed', 'cancelled')",
        ["source_airport_id", "destination_airport_id"],
    ),
    Scope(
        "landing_soon",
        f"{is_active('as_of')} AND arrival_time <= {shifted('as_of', timedelta(hours=1))}",
    ),
)


def inbound_scopes(
    subscriptions: DataFrame, flights: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each subscription's standard scope: the active flights inbound to its airport."""
    inbound = active_flights(flights, as_of).selectExpr(
        "destination_airport_id AS subscription_id",
        "id AS flight_id",
        "source_airport_id",
        "destination_airport_id",
        "arrival_time",
    )
    return _filter_known_subscriptions(inbound, subscriptions)


def custom_scopes(
    subscriptions: DataFrame,
    flights: DataFrame,
    scopes: Sequence[Scope],
    as_of: datetime,
) -> DataFrame:
    """Return the flights per subscription and scope. Scopes that filter the schedule share one scan."""
    return _filter_known_subscriptions(
        _select_scope_flights(flights, scopes, as_of), subscriptions
    )


def resolve_scope_names(subscriptions: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Resolve each subscription's `scope_name`: its view_name if in `scopes`, otherwise the standard scope."""
    is_defined = is_in("view_name", [scope.name for scope in (STANDARD_SCOPE, *scopes)])
    name_expr = f"IF({is_defined}, view_name, {text(STANDARD_SCOPE.name)})"
    return subscriptions.selectExpr(
        "id AS subscription_id", f"{name_expr} AS scope_name"
    )


def assigned_scopes(
    subscriptions: DataFrame,
    flights: DataFrame,
    scopes: Sequence[Scope],
    as_of: datetime,
) -> DataFrame:
    """Return the flights in the scope that `resolve_scope_names` assigns to each subscription."""
    if not scopes:
        return inbound_scopes(subscriptions, flights, as_of)
    assigned = resolve_scope_names(subscriptions, scopes)
    return _select_scope_flights(flights, [STANDARD_SCOPE, *scopes], as_of).join(
        assigned, assigned.columns, "left_semi"
    )


def flight_targets(scopes: DataFrame) -> DataFrame:
    """Unpivot each row of `scopes` into one row per target, dropping null target ids."""
    stack_args = ", ".join(
        f"'{target_type}', {column}" for target_type, column in TARGET_COLUMNS.items()
    )
    unpivoted = scopes.selectExpr(
        "*", f"stack(3, {stack_args}) AS (target_type, target_id)"
    )
    return unpivoted.filter("target_id IS NOT NULL")


def subscription_targets(scopes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the distinct targets that each subscription watches."""
    columns = ["subscription_id", *extra_keys, "target_type", "target_id"]
    return flight_targets(scopes).selectExpr(*columns).distinct()


def target_checks(scopes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every condition that a feed must evaluate for each in-scope flight and its airports."""
    checks = flight_targets(scopes).join(catalog, "target_type")
    return checks.selectExpr(
        "subscription_id",
        "flight_id",
        "condition_id",
        "target_type",
        "target_id",
        "name",
        "threshold",
    )


def subscription_sizes(
    subscriptions: DataFrame, targets: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count each subscription's targets by type and the total checks they require."""
    checks_per_target = catalog.groupBy("target_type").agg(F.expr("count(*) AS checks"))
    sizes = (
        targets.groupBy("subscription_id", "target_type")
        .count()
        .join(checks_per_target, "target_type", "left")
        .groupBy("subscription_id")
        .agg(
            sum_for_target_type(FLIGHT, "count").alias("flight_targets"),
            sum_for_target_type(SOURCE_AIRPORT, "count").alias("source_targets"),
            sum_for_target_type(DESTINATION_AIRPORT, "count").alias(
                "destination_targets"
            ),
            F.expr("sum(count * checks) AS checks"),
        )
    )
    subscription_names = subscriptions.selectExpr("id AS subscription_id", "name")
    return subscription_names.join(sizes, "subscription_id", "left").fillna(0)


def diff_target_snapshots(
    subscriptions: DataFrame, before: DataFrame, after: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compare two target snapshots per subscription.

    Counts the flights in each snapshot, and the source airports and active alerts gained or lost.
    """
    active_alert_counts = (
        alerts.filter("is_on").groupBy(*TARGET_KEY).agg(F.expr("count(*) AS raised"))
    )
    counts = (
        before.selectExpr(*SUBSCRIPTION_TARGET_KEY, "1L AS old")
        .join(
            after.selectExpr(*SUBSCRIPTION_TARGET_KEY, "1L AS new"),
            SUBSCRIPTION_TARGET_KEY,
            "full",
        )
        .join(active_alert_counts, TARGET_KEY, "left")
        .groupBy("subscription_id")
        .agg(
            sum_for_target_type(FLIGHT, "old").alias("flights_before"),
            sum_for_target_type(FLIGHT, "new").alias("flights_after"),
            sum_for_target_type(SOURCE_AIRPORT, "nvl2(old, 0, 1)").alias(
                "sources_gained"
            ),
            sum_for_target_type(SOURCE_AIRPORT, "nvl2(new, 0, 1)").alias(
                "sources_lost"
            ),
            F.expr("sum(nvl2(old, 0, raised)) AS alerts_gained"),
            F.expr("sum(nvl2(new, 0, raised)) AS alerts_lost"),
        )
    )
    return (
        subscriptions.selectExpr("id AS subscription_id")
        .join(counts, "subscription_id", "left")
        .fillna(0)
    )


def sum_for_target_type(target_type: str, column: str) -> Column:
    """Sum `column` over the rows of one target type, returning 0 if there are none."""
    return F.expr(f"nvl(sum({column}) FILTER (WHERE target_type = '{target_type}'), 0)")


def expired_targets(scopes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the `inbound_scopes` targets whose last flight arrived by `as_of`, with that arrival time."""
    targets = flight_targets(scopes).groupBy(*SUBSCRIPTION_TARGET_KEY)
    last_arrivals = targets.agg(F.expr("max(arrival_time) AS expired_at"))
    return last_arrivals.filter(f"expired_at <= {timestamp_literal(as_of)}")


def unwatched_alerts(
    alerts: DataFrame, targets: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the alerts last updated strictly before `cutoff` whose target no subscription watches."""
    stale_alerts = alerts.filter(f"updated_at < {timestamp_literal(cutoff)}")
    return stale_alerts.join(targets, TARGET_KEY, "left_anti").selectExpr(
        *alerts.columns
    )


def _filter_known_subscriptions(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    subscription_ids = subscriptions.selectExpr("id AS subscription_id")
    return df.join(subscription_ids, "subscription_id", "left_semi")


def _select_scope_flights(
    flights: DataFrame, scopes: Sequence[Scope], as_of: datetime
) -> DataFrame:
    if not scopes:
        raise ValueError("at least one scope is needed")
    selections = []
    if schedule_scopes := [scope for scope in scopes if scope.view is None]:
        selections.append(
            _select_from_view(
                flights.selectExpr("*", "id AS flight_id"), schedule_scopes, as_of
            )
        )
    for scope in scopes:
        if isinstance(scope.view, str):
            selections.append(
                _select_from_view(
                    flights.sparkSession.table(scope.view), [scope], as_of
                )
            )
        elif scope.view is not None:
            selections.append(_select_from_view(scope.view, [scope], as_of))
    return reduce(DataFrame.union, selections)


def _select_from_view(
    view: DataFrame, scopes: Sequence[Scope], as_of: datetime
) -> DataFrame:
    missing_columns = [
        column for column in TARGET_COLUMNS.values() if column not in view.columns
    ]
    if missing_columns:
        raise ValueError(f"scope {scopes[0].name!r} lacks {', '.join(missing_columns)}")
    stack_rows = [
        f"IF({scope.where}, bigint({watcher}), NULL), {text(scope.name)}"
        for scope in scopes
        for watcher in scope.watchers
    ]
    return (
        view.withColumn("as_of", F.expr(timestamp_literal(as_of)))
        .filter(" OR ".join(f"({scope.where})" for scope in scopes))
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (subscription_id, scope_name)",
            *(f"bigint({column}) AS {column}" for column in TARGET_COLUMNS.values()),
        )
        .filter("subscription_id IS NOT NULL")
    )

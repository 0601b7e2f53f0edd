"""Graph analytics on the flight network: disruption propagation and airport centrality."""

from datetime import timedelta

from pyspark.sql import DataFrame

from skyherald.functions.literals import is_in
from skyherald.functions.times import to_micros
from skyherald.operators.graphs import (
    connected_components,
    find_nearest_origins,
    page_rank,
)
from skyherald.operators.sequences import Sequences, lowest, slices_needed
from skyherald.schemas import AIRPORT_ROLES
from skyherald.sources.scratch import materialize

_IS_RAISED_AT_AIRPORT = f"is_on AND {is_in('target_type', AIRPORT_ROLES)}"
_CONNECTION_KEY = ["airport_id", "airline_id", "slot", "is_next_slot"]


def disruption_hops(
    alerts: DataFrame, conditions: DataFrame, flights: DataFrame, min_severity: int
) -> DataFrame:
    """Compute the minimum hop count from any airport with a severe alert to each reachable airport."""
    severe_conditions = conditions.filter(f"severity >= {min_severity}").selectExpr(
        "id AS condition_id"
    )
    severe_alerts = alerts.filter(_IS_RAISED_AT_AIRPORT).join(
        severe_conditions, "condition_id", "left_semi"
    )
    legs = flights.selectExpr(
        "source_airport_id AS node", "destination_airport_id"
    ).distinct()
    legs = materialize(legs, "legs")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return frontier.join(legs, "node").selectExpr(
            "destination_airport_id AS node", "origin"
        )

    reached = find_nearest_origins(
        severe_alerts.selectExpr("target_id AS node").distinct(), expand_frontier
    )
    return reached.selectExpr(
        "node AS airport_id", "steps AS hops", "origin AS origin_airport_id"
    )


def group_alerts_into_incidents(alerts: DataFrame, flights: DataFrame) -> DataFrame:
    """Group each condition's active airport alerts into connected components, with flights as edges."""
    active_alerts = alerts.filter(_IS_RAISED_AT_AIRPORT).selectExpr(
        "id AS alert_id", "condition_id", "target_id AS airport_id"
    )
    legs = flights.selectExpr(
        "least(source_airport_id, destination_airport_id) AS near",
        "greatest(source_airport_id, destination_airport_id) AS far",
    )
    left_alerts = active_alerts.selectExpr(
        "alert_id AS a", "condition_id", "airport_id AS near"
    )
    right_alerts = active_alerts.selectExpr(
        "alert_id AS b", "condition_id", "airport_id AS far"
    )
    edges = (
        legs.distinct()
        .join(left_alerts, "near")
        .join(right_alerts, ["far", "condition_id"])
    )
    components = connected_components(edges).selectExpr(
        "node AS alert_id", "root AS incident_id"
    )
    return (
        active_alerts.join(components, "alert_id", "left")
        .selectExpr(*active_alerts.columns, "nvl(incident_id, alert_id) AS incident_id")
        .join(components.groupBy("incident_id").count(), "incident_id", "left")
        .selectExpr(
            *active_alerts.columns, "incident_id", "nvl(count, 0) + 1 AS incident_size"
        )
    )


def knock_on_flights(flights: DataFrame, max_layover: timedelta) -> DataFrame:
    """Find flights a delay can propagate to through same-airline connections of at most `max_layover`.

    At a hub nearly every arrival connects with every departure, so connections are never enumerated.
    Instead, time is bucketed into slots of `max_layover`. A departure matches earlier arrivals in its
    own slot and arrivals in the previous slot at an equal or greater offset. Each case is a running
    minimum over one slot's movements: a forward pass for the first and a backward pass for the second.
    """
    operating_flights = flights.filter("status != 'cancelled'").withColumnRenamed(
        "id", "node"
    )
    slot_micros = to_micros(max_layover)
    departures = _build_movements(
        operating_flights,
        "source_airport_id",
        "departure_time",
        slot_micros,
        is_arrival=False,
    )
    arrivals = _build_movements(
        operating_flights,
        "destination_airport_id",
        "arrival_time",
        slot_micros,
        is_arrival=True,
    )
    num_slices = slices_needed(departures.union(arrivals), _CONNECTION_KEY)

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        frontier_arrivals = arrivals.join(frontier, "node")
        candidate_departures = departures.join(
            frontier_arrivals, _CONNECTION_KEY, "left_semi"
        )
        movements = candidate_departures.unionByName(
            frontier_arrivals, allowMissingColumns=True
        )
        return (
            Sequences.of(movements, _CONNECTION_KEY, ["turn", "node"], num_slices)
            .look_back(fed_by=lowest("origin"))
            .result()
            .filter("origin IS NULL AND fed_by IS NOT NULL")
            .selectExpr("node", "fed_by AS origin")
        )

    reached = find_nearest_origins(
        operating_flights.filter("status = 'delayed'").select("node"), expand_frontier
    )
    return reached.join(operating_flights, "node").selectExpr(
        "node AS flight_id",
        "airline_id",
        "destination_airport_id",
        "steps AS legs",
        "origin AS root_flight_id",
    )


def compute_hub_scores(routes: DataFrame) -> DataFrame:
    """Return each airport's PageRank in the route network and its inbound route count."""
    edges = routes.selectExpr(
        "source_airport_id AS source", "destination_airport_id AS destination"
    )
    return page_rank(edges).selectExpr(
        "node AS airport_id", "inbound AS inbound_routes", "score"
    )


def _build_movements(
    flights: DataFrame,
    airport_col: str,
    time_col: str,
    slot_micros: int,
    *,
    is_arrival: bool,
) -> DataFrame:
    """Emit one row per movement and pass. `slot` is the arrival's time bucket and `turn` the sort key.

    At equal offsets, an arrival sorts after a departure in the forward pass, excluding zero-length
    layovers. It sorts before the departure in the backward pass, including layovers of exactly one slot.
    """
    offset = f"pmod(unix_micros({time_col}), {slot_micros})"
    slot = f"unix_micros({time_col}) - {offset}"
    sort_key = f"(2 * {offset} + {int(is_arrival)})"
    stack_args = f"false, {slot}, {sort_key}, true, {slot} - {0 if is_arrival else slot_micros}, -{sort_key}"
    return flights.selectExpr(
        "node",
        f"{airport_col} AS airport_id",
        "airline_id",
        f"stack(2, {stack_args}) AS (is_next_slot, slot, turn)",
    )

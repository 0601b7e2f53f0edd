"""Derive the flight schedule from routes, identify active flights, and rank airports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.literals import timestamp_literal, is_in, text
from skyherald.schemas import ACTIVE_STATUSES

# The route id determines a flight's departure hour and, by the first matching divisor, its status.
DEPARTURE_SLOTS = 12
FLIGHT_HOURS = 2
STATUS_BY_DIVISOR = {15: "cancelled", 7: "delayed", 5: "departed"}
UNKNOWN_CARRIER_CODE = "XX"


def is_active(as_of: datetime | str) -> str:
    """Return a SQL predicate for an active status and arrival after `as_of`, a timestamp or column name.

    Departure time is ignored.
    """
    as_of_expr = timestamp_literal(as_of) if isinstance(as_of, datetime) else as_of
    return f"({is_in('status', ACTIVE_STATUSES)} AND arrival_time > {as_of_expr})"


def active_flights(flights: DataFrame, as_of: datetime) -> DataFrame:
    return flights.filter(is_active(as_of))


def inactive_flights(flights: DataFrame, as_of: datetime) -> DataFrame:
    return flights.filter(f"NOT {is_active(as_of)}")


def derive_flights(
    routes: DataFrame, airlines: DataFrame, base_time: datetime
) -> DataFrame:
    """Generate one flight per route with a known airline, reusing the route id as the flight id."""
    carriers = airlines.selectExpr(
        "id AS airline_id",
        f"coalesce(iata, icao, {text(UNKNOWN_CARRIER_CODE)}) AS carrier_code",
    )
    departure_slot = f"id % {DEPARTURE_SLOTS}"
    status_cases = " ".join(
        f"WHEN id % {divisor} = 0 THEN '{status}'"
        for divisor, status in STATUS_BY_DIVISOR.items()
    )
    return routes.join(carriers, "airline_id").selectExpr(
        "id",
        "id AS route_id",
        "airline_id",
        "concat(carrier_code, lpad(string(id), 4, '0')) AS flight_number",
        "source_airport_id",
        "destination_airport_id",
        f"timestampadd(HOUR, {departure_slot}, {timestamp_literal(base_time)}) AS departure_time",
        f"timestampadd(HOUR, {departure_slot} + {FLIGHT_HOURS}, {timestamp_literal(base_time)}) AS arrival_time",
        f"CASE {status_cases} ELSE 'scheduled' END AS status",
    )


def route_diagnostics(routes: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return a single row counting routes that join to an airline and routes with a null or unknown airline."""
    route_counts = routes.groupBy("airline_id").agg(F.expr("count(*) AS routes"))
    known_airlines = airlines.selectExpr("id AS airline_id", "true AS is_known")

    def count_routes_where(predicate: str) -> str:
        return f"nvl(sum(routes) FILTER (WHERE {predicate}), 0)"

    return route_counts.join(known_airlines, "airline_id", "full").selectExpr(
        "nvl(sum(routes), 0) AS total_routes",
        "count(is_known) AS total_airlines",
        f"{count_routes_where('is_known')} AS joinable_routes",
        f"{count_routes_where('airline_id IS NULL')} AS null_airline_routes",
        f"{count_routes_where('airline_id IS NOT NULL AND is_known IS NULL')} AS unknown_airline_routes",
    )


def routes_per_destination(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return airport_id, name, country and route_count for each known airport with inbound routes."""
    inbound_routes = routes.groupBy(F.expr("destination_airport_id AS airport_id"))
    airport_lookup = airports.selectExpr("id AS airport_id", "name", "country")
    return airport_lookup.join(
        inbound_routes.agg(F.expr("count(*) AS route_count")), "airport_id"
    )


def top_destinations(
    routes: DataFrame, airports: DataFrame, country: str, k: int
) -> DataFrame:
    """Return the top `k` airports in `country` by inbound route count, breaking ties by lowest id."""
    route_counts = routes_per_destination(
        routes, airports.filter(f"country = {text(country)}")
    )
    return route_counts.orderBy(F.desc("route_count"), "airport_id").limit(k)


def top_destinations_by_country(
    routes: DataFrame, airports: DataFrame, k: int
) -> DataFrame:
    """Compute `top_destinations` for every country. Each task keeps `k` rows per country before the shuffle."""
    rank_expr = (
        "row_number() OVER (PARTITION BY country ORDER BY route_count DESC, airport_id)"
    )
    return (
        routes_per_destination(routes, airports.filter("country IS NOT NULL"))
        .selectExpr(
            "country", f"{rank_expr} AS place", "airport_id", "name", "route_count"
        )
        .filter(f"place <= {k}")
    )

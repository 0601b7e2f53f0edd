"""Operational reports for flights and airports: alert boards, exposure and condition co-occurrence."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.functions.literals import timestamp_literal, is_in
from skyherald.operators.catalog import collect_distinct_values
from skyherald.operators.scopes import flight_targets, sum_for_target_type
from skyherald.operators.sequences import Sequences, slices_needed, running_sum
from skyherald.schemas import (
    AIRPORT_ROLES,
    DESTINATION_AIRPORT,
    FLIGHT,
    SOURCE_AIRPORT,
    TARGET_KEY,
)
from skyherald.sources.scratch import materialize


def build_alert_board(
    flights: DataFrame, alerts: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Count the active alerts for each flight and its two airports, and identify the most severe."""
    per_target = (
        _with_severity(alerts.filter("is_on"), conditions)
        .groupBy(*TARGET_KEY)
        .agg(
            F.expr("count(*) AS alerts"),
            F.expr(
                "min(struct(-bigint(severity) AS rank, condition_id, severity)) AS worst"
            ),
        )
    )
    return (
        flight_targets(flights.withColumnRenamed("id", "flight_id"))
        .join(per_target, TARGET_KEY, "left")
        .groupBy("flight_id", "flight_number")
        .agg(
            sum_for_target_type(FLIGHT, "alerts").alias("flight_alerts"),
            sum_for_target_type(SOURCE_AIRPORT, "alerts").alias("source_alerts"),
            sum_for_target_type(DESTINATION_AIRPORT, "alerts").alias(
                "destination_alerts"
            ),
            F.expr("min(worst).severity AS max_severity"),
            F.expr("min(worst).condition_id AS worst_condition_id"),
        )
    )


def compute_alert_exposure(
    flights: DataFrame, episodes: DataFrame, conditions: DataFrame, open_until: datetime
) -> DataFrame:
    """Count the episodes active at departure, in flight and at arrival for each non-cancelled flight."""
    operating_flights = flights.filter("status != 'cancelled'").withColumnRenamed(
        "id", "flight_id"
    )
    intervals = _with_severity(episodes, conditions).selectExpr(
        *TARGET_KEY,
        "severity",
        "started_at",
        f"nvl(ended_at, {timestamp_literal(open_until)}) AS ended_at",
    )
    intervals = materialize(intervals, "episodes")
    in_flight = (
        intervals.filter(f"target_type = '{FLIGHT}'")
        .join(operating_flights, F.expr("target_id = flight_id"))
        .filter("started_at <= arrival_time AND ended_at > departure_time")
        .selectExpr("flight_id", "target_type", "1L AS episodes", "severity")
    )
    severities = collect_distinct_values(conditions, "severity")
    return (
        in_flight.union(
            _compute_airport_exposure(operating_flights, intervals, severities or [0])
        )
        .groupBy("flight_id")
        .agg(
            sum_for_target_type(SOURCE_AIRPORT, "episodes").alias("at_departure"),
            sum_for_target_type(DESTINATION_AIRPORT, "episodes").alias("at_arrival"),
            sum_for_target_type(FLIGHT, "episodes").alias("in_flight"),
            F.expr("max(severity) AS max_severity"),
        )
    )


def condition_cooccurrence(alerts: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of conditions active on the same target.

    A target has at most one alert per condition. Targets are pre-aggregated by alert profile, so
    condition pairs are generated once per distinct profile rather than once per target.
    """
    profiles = (
        alerts.groupBy(*TARGET_KEY)
        .agg(F.expr("sort_array(collect_list(struct(condition_id, is_on))) AS profile"))
        .groupBy("profile")
        .agg(F.expr("count(*) AS targets"))
    )
    return (
        profiles.selectExpr("*", "posexplode(profile) AS (index, a)")
        .selectExpr(
            "targets", "a", "explode(slice(profile, index + 2, size(profile))) AS b"
        )
        .groupBy(
            F.expr("a.condition_id AS condition_a"),
            F.expr("b.condition_id AS condition_b"),
        )
        .agg(
            F.expr("sum(targets) AS shared_targets"),
            F.expr("sum(IF(a.is_on, targets, 0)) AS on_a"),
            F.expr("sum(IF(b.is_on, targets, 0)) AS on_b"),
            F.expr("sum(IF(a.is_on AND b.is_on, targets, 0)) AS on_both"),
        )
        .filter("on_both > 0")
        .selectExpr(
            "*", "double(on_both) * shared_targets / (double(on_a) * on_b) AS lift"
        )
    )


def _with_severity(df: DataFrame, conditions: DataFrame) -> DataFrame:
    return df.join(
        conditions.selectExpr("id AS condition_id", "severity"), "condition_id"
    )


def _compute_airport_exposure(
    flights: DataFrame, intervals: DataFrame, severities: list[int]
) -> DataFrame:
    """Return the count and maximum severity of the episodes open at each departure and arrival.

    An airport's episodes and movements are unioned into one timeline with a running count of open
    episodes per severity. A join would produce the Cartesian product of a hub's flights and episodes.
    """
    movements = flights.selectExpr(
        "flight_id",
        f"""stack(2, '{SOURCE_AIRPORT}', source_airport_id, departure_time,
            '{DESTINATION_AIRPORT}', destination_airport_id, arrival_time)
            AS (target_type, target_id, at)""",
    )
    boundaries = intervals.filter(
        f"{is_in('target_type', AIRPORT_ROLES)} AND started_at < ended_at"
    )
    boundaries = boundaries.selectExpr(
        *TARGET_KEY, "severity", "stack(2, started_at, 1, ended_at, -1) AS (at, step)"
    )
    severity_by_col = {
        f"open_{index}": severity for index, severity in enumerate(severities)
    }
    max_severity_cases = " ".join(
        f"WHEN {name} > 0 THEN {s}" for name, s in reversed(severity_by_col.items())
    )

    # An episode boundary has a null flight_id, so it sorts before movements with the same timestamp.
    timeline = Sequences.of(
        movements.unionByName(boundaries, allowMissingColumns=True),
        TARGET_KEY,
        ["at", "flight_id"],
        slices_needed(movements, TARGET_KEY),
    )
    running_counts = {
        name: running_sum(f"IF(severity = {s}, step, 0)")
        for name, s in severity_by_col.items()
    }
    return (
        timeline.look_back(**running_counts)
        .result()
        .selectExpr(
            "flight_id",
            "target_type",
            f"{' + '.join(severity_by_col)} AS episodes",
            f"CASE {max_severity_cases} END AS severity",
        )
        .filter("flight_id IS NOT NULL AND episodes > 0")
    )

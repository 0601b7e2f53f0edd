"""Test parsing of source CSV files. The malformed lines are synthetic test data."""

import logging

import pytest

from skyherald.jobs import names
from skyherald.operators.flights import derive_flights
from skyherald.operators.imports import parse_file
from skyherald.sources.delivered_files import (
    AIRLINES,
    AIRPORTS,
    COUNTRIES,
    LAYOUTS,
    PLANES,
)
from skyherald.sources.tables import literal_table
from tests.support import at, table, collect_sorted_tuples

ROUTE_SCHEMA = "id bigint, airline_id bigint, source_airport_id bigint, destination_airport_id bigint"
AIRLINE_SCHEMA = "id bigint, iata string, icao string"


def parse_lines(spark, layout, lines):
    rows = [
        (10 * line_number, layout.file_name, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    return parse_file(table(spark, "import_lines", rows), layout)


def test_only_unquoted_null_marker_is_null_and_backslashes_are_literal(spark):
    fields = [
        "\\N",
        '"\\N"',
        '""',
        "",
        '"a ""q"" b"',
        '"back\\"',
        '" a,b "',
        '"' + '""x' * 50_000 + '"',
    ]
    planes = parse_lines(spark, PLANES, [f"{field},A,B" for field in fields]).table()
    actual = [name for _, name in collect_sorted_tuples(planes, "id", "name")]
    assert actual == [None, "\\N", "", "", 'a "q" b', "back\\", " a,b ", '"x' * 50_000]


def test_unquoted_empty_field_is_null_in_countries_file(spark):
    countries = parse_lines(spark, COUNTRIES, ["A,\\N,", "", ",AB,ABC", '"","",X'])
    assert collect_sorted_tuples(countries.table()) == [
        (1, "A", "\\N", None),
        (4, "", "", "X"),
    ]
    assert collect_sorted_tuples(countries.rejected(), "line_id", "reason") == [
        (20, "malformed"),
        (30, "missing_value"),
    ]


def test_rejected_lines_report_first_failure_and_do_not_reserve_ids(spark):
    reason_by_line = {
        '7,"open,,,,,,Y': "malformed",
        '7,"a"b,,,,,,Y': "malformed",
        "7,a,,,,,,Y,": "malformed",
        "7.0,a,,,,,,Yes": "bad_number",
        ",a,,,,,,Y": "bad_number",
        "9223372036854775808,a,,,,,,Y": "bad_number",
        "\\N,a,,,,,,Yes": "missing_value",
        "7,a,,,,,,Yes": "too_long",
        '" +7 ",first,,,,,,𝄞': None,
        "007,second,,,,,,Y": "duplicate_id",
    }
    airlines = parse_lines(spark, AIRLINES, reason_by_line)
    assert collect_sorted_tuples(airlines.table(), "id", "name") == [(7, "first")]
    assert dict(collect_sorted_tuples(airlines.rejected(), "line", "reason")) == {
        k: v for k, v in reason_by_line.items() if v
    }


def test_doubles_must_be_finite_decimals(spark):
    raw_values = [
        "-1.5",
        " .5 ",
        "2.",
        "1e2",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "",
    ]
    airports = parse_lines(
        spark,
        AIRPORTS,
        [f"{n},,,,,,{text},0,0,0,,,," for n, text in enumerate(raw_values)],
    )
    assert collect_sorted_tuples(airports.table(), "id", "latitude") == [
        (0, -1.5),
        (1, 0.5),
        (2, 2.0),
        (3, 100.0),
    ]


def test_derives_flight_number_times_and_status_from_route_id(spark):
    routes = [(105, 1), (35, 2), (10, 3), (1, 4), (12345, 1), (2, 9), (3, None)]
    airlines = [(1, "AA", "AAL"), (2, None, "BBB"), (3, None, None), (4, "", "DDD")]
    flights = derive_flights(
        literal_table(spark, [(*route, 1, 2) for route in routes], ROUTE_SCHEMA),
        literal_table(spark, airlines, AIRLINE_SCHEMA),
        at(),
    )
    assert collect_sorted_tuples(
        flights, "id", "flight_number", "status", "departure_time", "arrival_time"
    ) == [
        (1, "0001", "scheduled", at(hours=1), at(hours=3)),
        (10, "XX0010", "departed", at(hours=10), at(hours=12)),
        (35, "BBB0035", "delayed", at(hours=11), at(hours=13)),
        (105, "AA0105", "cancelled", at(hours=9), at(hours=11)),
        (12345, "AA1234", "cancelled", at(hours=9), at(hours=11)),
    ]

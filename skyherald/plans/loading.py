"""Plans that build reference tables and a flight schedule from the raw CSV lines in `import_lines`."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyherald.jobs import names, setup
from skyherald.operators import flights, scopes
from skyherald.operators.imports import ParsedFile, parse_file
from skyherald.plans.common import (
    SNAPSHOT_AT,
    open_seeded_store,
    open_store,
    parse_input_tables,
    load_targets,
)
from skyherald.sources import delivered_files as files
from skyherald.sources.scratch import scratch_folder
from skyherald.sources.store import Transaction
from skyherald.sources.tables import TableFolder


def load_countries_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the countries, numbered by line. This is the only file whose empty fields are read as null."""
    return _load_file(spark, data_dir, files.COUNTRIES, out_dir)


def load_airlines_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the airlines, deduplicating by id and keeping the first valid line."""
    return _load_file(spark, data_dir, files.AIRLINES, out_dir)


def load_airports_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the airports, deduplicating by id and keeping the first valid line."""
    return _load_file(spark, data_dir, files.AIRPORTS, out_dir)


def load_planes_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the aircraft types, numbered by line."""
    return _load_file(spark, data_dir, files.PLANES, out_dir)


def load_routes_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the routes, numbered by line, excluding those with a missing airport."""
    return _load_file(spark, data_dir, files.ROUTES, out_dir)


def rejected_import_lines(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write rejected lines to one quarantine table per file, so the data provider can fix them."""
    parsed_files = setup.parse_files(
        _read_import_lines(spark, data_dir), *files.LAYOUTS
    )
    rejected_by_table = {
        names.quarantine_table(parsed.layout.table): parsed.rejected()
        for parsed in parsed_files
    }
    store = open_store(spark, out_dir)
    store.run(
        lambda tx: [
            tx.replace(name, lines) for name, lines in rejected_by_table.items()
        ]
    )
    return reduce(DataFrame.union, map(store.read, rejected_by_table))


def load_reference_data(
    spark: SparkSession,
    data_dir: str,
    *,
    base_time: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Load all five CSV files, rebuild the flights, and return a per-table load report."""
    input_folder = _write_input_files(spark, data_dir)

    def load_tables(tx: Transaction) -> list[ParsedFile]:
        parsed_files = setup.load_folder(tx, input_folder)
        setup.regenerate_flights(tx, tx.read("routes"), tx.read("airlines"), base_time)
        return parsed_files

    store = open_store(spark, out_dir)
    return setup.build_load_report(store, store.run(load_tables))


def regenerate_flights(
    spark: SparkSession,
    data_dir: str,
    *,
    base_time: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the full schedule with one flight after `base_time` per route with a known airline."""
    routes, airlines = parse_input_tables(spark, data_dir, files.ROUTES, files.AIRLINES)
    store = open_store(spark, out_dir)
    store.run(lambda tx: setup.regenerate_flights(tx, routes, airlines, base_time))
    return store.read(names.FLIGHTS)


def route_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes, airlines and routes with a matching airline, to diagnose missing flights."""
    return flights.route_diagnostics(
        *parse_input_tables(spark, data_dir, files.ROUTES, files.AIRLINES)
    )


def top_destinations_by_country(
    spark: SparkSession, data_dir: str, *, places: int = setup.AIRPORT_COUNT
) -> DataFrame:
    """Rank each country's airports by inbound routes, as candidates for subscriptions."""
    routes, airports = parse_input_tables(spark, data_dir, files.ROUTES, files.AIRPORTS)
    return flights.top_destinations_by_country(routes, airports, places)


def bootstrap_alert_service(
    spark: SparkSession,
    data_dir: str,
    *,
    start_time: datetime = SNAPSHOT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Bootstrap a service from the CSV files, and summarize each subscription's targets and checks."""
    store = setup.bootstrap(
        spark,
        _write_input_files(spark, data_dir),
        out_dir or scratch_folder(spark, "store"),
        start_time,
        rule_tables=TableFolder(spark, data_dir),
    )
    return scopes.subscription_sizes(
        store.read(names.SUBSCRIPTIONS),
        store.read(names.TARGETS),
        store.read(names.CATALOG),
    )


def swap_live_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    line_end: str = "\r\n",
    out_dir: str | None = None,
) -> DataFrame:
    """Replace a running service's schedule from new input files, and diff each subscription's targets."""
    tables = TableFolder(spark, data_dir)
    input_folder = _write_input_files(spark, data_dir, line_end)
    store = open_seeded_store(tables, out_dir)
    store.run(lambda tx: setup.replace_schedule(tx, input_folder, as_of))
    return scopes.diff_target_snapshots(
        store.read(names.SUBSCRIPTIONS),
        load_targets(tables, as_of),
        store.read(names.TARGETS),
        store.read(names.ALERTS),
    )


def _read_import_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(names.IMPORT_LINES)


def _write_input_files(spark: SparkSession, data_dir: str, line_end: str = "\n") -> str:
    folder = scratch_folder(spark, "delivered")
    files.write_files(_read_import_lines(spark, data_dir), folder, line_end)
    return folder


def _load_file(
    spark: SparkSession, data_dir: str, layout: files.FileLayout, out_dir: str | None
) -> DataFrame:
    parsed = parse_file(_read_import_lines(spark, data_dir), layout)
    store = open_store(spark, out_dir)
    store.run(lambda tx: setup.store_file(tx, parsed))
    return store.read(layout.table)

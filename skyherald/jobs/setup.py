"""Initialize a store for ingestion: reference data, flights, rules, subscriptions and users."""

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyherald.functions.literals import is_in
from skyherald.functions.times import EPOCH
from skyherald.jobs import names
from skyherald.operators import catalog, flights, scopes, subscribers
from skyherald.operators.ids import number_rows
from skyherald.operators.imports import ParsedFile, parse_file
from skyherald.operators.scopes import Scope
from skyherald.schemas import FLIGHT, SCHEMAS
from skyherald.session import run_concurrently
from skyherald.sources.delivered_files import (
    FILE_ORDER,
    LAYOUTS,
    FileLayout,
    read_lines,
)
from skyherald.sources.scratch import materialize, observe_metrics
from skyherald.sources.store import Store, Transaction
from skyherald.sources.tables import TableReader, literal_table

log = logging.getLogger(__name__)

# Defaults for selecting the airports that a new installation subscribes to.
HOME_COUNTRY = "United States"
AIRPORT_COUNT = 30

_INITIALLY_EMPTY_TABLES = (
    names.SUBSCRIPTIONS,
    names.USER_SUBSCRIPTIONS,
    names.PREFERENCES,
    names.ALERTS,
    names.STAGING,
)


def bootstrap(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    start_time: datetime,
    *,
    rule_tables: TableReader | None = None,
    country: str = HOME_COUNTRY,
    airport_count: int = AIRPORT_COUNT,
) -> Store:
    """Initialize a store for ingestion from the five input files, in a single transaction.

    Conditions and templates are read from `rule_tables` if provided; otherwise the defaults are used.
    Rerunning reloads the files and preserves existing alerts, subscriptions and users.
    """

    def initialize_store(tx: Transaction) -> None:
        if rule_tables is None:
            seed_conditions(tx, catalog.build_default_templates(spark))
        else:
            install_rules(
                tx,
                rule_tables.read(names.CONDITIONS),
                rule_tables.read(names.TEMPLATES),
            )
        for name in _INITIALLY_EMPTY_TABLES:
            if not tx.has(name):
                tx.replace(name, literal_table(spark, [], SCHEMAS[name]))
        load_folder(tx, input_folder)
        provision_subscriptions(
            tx, tx.read("routes"), tx.read("airports"), country, airport_count
        )
        regenerate_flights(tx, tx.read("routes"), tx.read("airlines"), start_time)
        rebuild_targets(tx, start_time)

    store = Store(spark, output_folder)
    store.run(initialize_store)
    return store


def parse_files(lines: DataFrame, *layouts: FileLayout) -> list[ParsedFile]:
    """Parse the files in `lines` concurrently, one per layout."""
    return run_concurrently(
        lines.sparkSession, *(partial(parse_file, lines, layout) for layout in layouts)
    )


def store_file(tx: Transaction, parsed: ParsedFile) -> None:
    """Overwrite a file's table with its valid rows and its quarantine table with the rejected ones."""
    tx.replace(parsed.layout.table, parsed.table())
    tx.replace(names.quarantine_table(parsed.layout.table), parsed.rejected())


def load_folder(tx: Transaction, folder: str) -> list[ParsedFile]:
    """Load the five input files in `folder`. Invalid lines never fail the load."""
    lines = read_lines(tx.spark, folder)
    numbered_lines = number_rows(lines, ["file_name"], FILE_ORDER, "position")
    lines = numbered_lines.selectExpr(
        "position AS line_id", "file_name", "line", "position"
    )
    files = parse_files(materialize(lines, "lines"), *LAYOUTS)
    for parsed in files:
        store_file(tx, parsed)
    return files


def build_load_report(reader: TableReader, files: Iterable[ParsedFile]) -> DataFrame:
    """Count the rows read, rejected, dropped and stored for each loaded table and for flights."""
    count_sources = [
        ("flights", "read", reader.read("routes")),
        ("flights", "stored", reader.read("flights")),
    ]
    for parsed in files:
        table = parsed.layout.table
        count_sources += [
            (table, "read", parsed.lines),
            (table, "rejected", reader.read(names.quarantine_table(table))),
            (table, "stored", reader.read(table)),
        ]
    counts = (
        df.selectExpr(
            f"'{table}' AS table_name", f"'{status}' AS fate", "count(*) AS row_count"
        )
        for table, status, df in count_sources
    )
    return (
        reduce(DataFrame.union, counts)
        .groupBy("table_name")
        .pivot("fate", ["read", "rejected", "stored"])
        .sum("row_count")
        .fillna(0)
        .selectExpr(
            "table_name",
            "read AS rows_read",
            "rejected AS rows_rejected",
            "read - rejected - stored AS rows_dropped",
            "stored AS rows_stored",
        )
    )


def regenerate_flights(
    tx: Transaction, routes: DataFrame, airlines: DataFrame, base_time: datetime
) -> int:
    """Overwrite the flight schedule and return its row count. Log route diagnostics if it is empty."""
    schedule, observation = observe_metrics(
        flights.derive_flights(routes, airlines, base_time), rows="count(*)"
    )
    tx.replace(names.FLIGHTS, schedule).result()
    row_count = observation.get["rows"]
    if row_count:
        log.info("wrote %d flights", row_count)
    else:
        diagnostics = flights.route_diagnostics(routes, airlines).first()
        log.warning("no route gave a flight: %s", diagnostics.asDict())
    return row_count


def install_rules(tx: Transaction, conditions: DataFrame, templates: DataFrame) -> None:
    """Overwrite the conditions, their templates and the catalog that joins them."""
    tx.replace(names.CONDITIONS, conditions)
    tx.replace(names.TEMPLATES, templates)
    tx.replace(names.CATALOG, catalog.condition_catalog(conditions, templates))


def seed_conditions(
    tx: Transaction,
    templates: DataFrame,
    rules: Iterable[catalog.ThresholdRule] = catalog.DEFAULT_RULES,
) -> None:
    """Install the `rules` that reference a template in `templates`."""
    install_rules(tx, catalog.resolve_conditions(rules, templates), templates)


def provision_subscriptions(
    tx: Transaction,
    routes: DataFrame,
    airports: DataFrame,
    country: str = HOME_COUNTRY,
    airport_count: int = AIRPORT_COUNT,
) -> DataFrame:
    """Get or create subscriptions for a country's busiest destinations, leaving existing ones unchanged."""
    top_airports = materialize(
        flights.top_destinations(routes, airports, country, airport_count), "top"
    )
    new_subscriptions = subscribers.build_new_subscriptions(
        top_airports, tx.read(names.SUBSCRIPTIONS)
    )
    tx.upsert(names.SUBSCRIPTIONS, new_subscriptions, ["id"])
    return tx.read(names.SUBSCRIPTIONS).join(
        top_airports.selectExpr("airport_id AS id"), "id", "semi"
    )


def publish_scope_views(
    subscriptions: DataFrame, schedule: DataFrame, as_of: datetime
) -> None:
    """Register each subscription's active inbound flights as a temp view named by its view_name.

    Meant for ad hoc SQL on a small set of subscriptions. Jobs resolve all scopes in one join instead.
    """
    inbound = flights.active_flights(schedule, as_of).selectExpr(
        "id AS flight_id", "source_airport_id", "destination_airport_id"
    )
    for subscription in subscriptions.collect():
        quoted_name = "`" + subscription.view_name.replace("`", "``") + "`"
        inbound.filter(
            f"destination_airport_id = {subscription.id}"
        ).createOrReplaceTempView(quoted_name)


def define_scopes(tx: Transaction, definitions: Sequence[Scope]) -> None:
    """Upsert scope definitions by name for use by `assign_scopes`. Their views must be named."""
    scopes_by_name = {scope.name: scope for scope in (*read_scopes(tx), *definitions)}
    if scopes.STANDARD_SCOPE.name in scopes_by_name or any(
        isinstance(scope.view, DataFrame) for scope in definitions
    ):
        raise ValueError(
            "a stored scope cannot replace the standard one, or select from an unnamed DataFrame"
        )
    # Build the plan now to fail fast on a definition that would break every later rebuild.
    scopes.assigned_scopes(
        tx.read(names.SUBSCRIPTIONS), tx.read(names.FLIGHTS), definitions, EPOCH
    )
    rows = [
        (scope.name, scope.where, list(scope.watchers), scope.view)
        for scope in scopes_by_name.values()
    ]
    schema = "name string, filter string, watchers array<string>, view string"
    tx.replace(names.SCOPES, literal_table(tx.spark, rows, schema))


def read_scopes(tx: Transaction | Store) -> list[Scope]:
    """Return the scope definitions stored by `define_scopes`."""
    return (
        [Scope(*row) for row in tx.read(names.SCOPES).collect()]
        if tx.has(names.SCOPES)
        else []
    )


def assign_scopes(tx: Transaction, assignments: DataFrame) -> None:
    """Set the view_name of each `subscription_id` to its `scope_name`, for the next `rebuild_targets`.

    Raises ValueError for undefined or conflicting scopes. Unknown subscriptions are ignored.
    """
    is_defined = is_in(
        "scope_name",
        [scope.name for scope in (scopes.STANDARD_SCOPE, *read_scopes(tx))],
    )
    is_valid = f"bool_and(nvl({is_defined}, false)) AND min(scope_name) = max(scope_name) AS is_valid"
    by_subscription = assignments.groupBy(F.expr("bigint(subscription_id) AS id"))
    resolved = materialize(
        by_subscription.agg(F.expr("max(scope_name) AS view_name"), F.expr(is_valid)),
        "scopes",
    )
    if invalid_row := resolved.filter("NOT is_valid").first():
        raise ValueError(
            f"subscription {invalid_row.id} is assigned an undefined scope, or more than one"
        )
    updates = (
        tx.read(names.SUBSCRIPTIONS)
        .drop("view_name")
        .join(resolved.drop("is_valid"), "id")
    )
    tx.upsert(names.SUBSCRIPTIONS, updates, ["id"])


def rebuild_targets(tx: Transaction, as_of: datetime) -> None:
    """Overwrite the snapshot of subscription targets. Ingestion uses it until the next call.

    Each subscription uses the stored scope matching its view_name, defaulting to its active inbound flights.
    """
    subscriptions = tx.read(names.SUBSCRIPTIONS)
    schedule = tx.read(names.FLIGHTS)
    scoped_flights = scopes.assigned_scopes(
        subscriptions, schedule, read_scopes(tx), as_of
    )
    tx.replace(names.TARGETS, scopes.subscription_targets(scoped_flights))


def replace_schedule(tx: Transaction, folder: str, as_of: datetime) -> None:
    """Refresh a running service's reference tables, flights and targets from new input files.

    New ids start above every flight id used by a flight or alert, so new flights never inherit old alerts.
    """
    used_ids = [tx.read(names.FLIGHTS).select("id")]
    for name in filter(tx.has, (names.ALERTS, names.ALERT_ARCHIVE)):
        used_ids.append(
            tx.read(name).filter(f"target_type = '{FLIGHT}'").select("target_id")
        )
    max_id = (
        reduce(DataFrame.union, used_ids).selectExpr("greatest(max(id), 0)").first()[0]
    )
    load_folder(tx, folder)
    schedule = flights.derive_flights(tx.read("routes"), tx.read("airlines"), as_of)
    tx.replace(names.FLIGHTS, schedule.withColumn("id", F.col("id") + max_id))
    rebuild_targets(tx, as_of)

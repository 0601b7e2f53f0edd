"""Default timestamps and table-loading helpers shared by the plans."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyherald.jobs import names, setup
from skyherald.operators import merge, scopes
from skyherald.operators.broadcasts import shared
from skyherald.operators.catalog import read_catalog
from skyherald.operators.fanout import Audience
from skyherald.operators.preferences import derive_preference_events
from skyherald.operators.reports import get_latest_reports, strip_payloads
from skyherald.schemas import SCHEMAS, STORED_TABLES
from skyherald.sources.delivered_files import FileLayout
from skyherald.sources.scratch import scratch_folder
from skyherald.sources.store import Store, Transaction
from skyherald.sources.tables import TableFolder, TableReader

# Default timestamps: the snapshot time of the stored tables and the end of the recorded feeds.
SNAPSHOT_AT = datetime(2026, 2, 3, 12, tzinfo=UTC)
FEEDS_END_AT = datetime(2026, 2, 3, 14, tzinfo=UTC)


def open_store(spark: SparkSession, out_dir: str | None) -> Store:
    return Store(spark, out_dir or scratch_folder(spark, "store"))


def open_seeded_store(
    tables: TableFolder, out_dir: str | None, only: Iterable[str] = tuple(STORED_TABLES)
) -> Store:
    """Open a store and seed any missing tables listed in `only` with copies from `tables`."""

    def copy_tables(tx: Transaction) -> None:
        for name in only:
            tx.create(name, SCHEMAS[name], copy_of=tables.path(name))

    store = open_store(tables.spark, out_dir)
    store.run(copy_tables)
    return store


def overwrite_and_read(
    table_name: str, df: DataFrame, out_dir: str | None, *, by_batch: bool = False
) -> DataFrame:
    """Overwrite `table_name` with `df` and read it back."""
    store = open_store(df.sparkSession, out_dir)
    store.run(lambda tx: tx.replace(table_name, df, by_batch=by_batch))
    return store.read(table_name)


def parse_input_tables(
    spark: SparkSession, data_dir: str, *layouts: FileLayout
) -> list[DataFrame]:
    """Parse the input file for each layout and return the rows that a load would write."""
    lines = TableFolder(spark, data_dir).read(names.IMPORT_LINES)
    return [parsed_file.table() for parsed_file in setup.parse_files(lines, *layouts)]


def load_scopes(tables: TableReader, as_of: datetime) -> DataFrame:
    return scopes.inbound_scopes(
        tables.read(names.SUBSCRIPTIONS), tables.read(names.FLIGHTS), as_of
    )


def load_targets(tables: TableReader, as_of: datetime) -> DataFrame:
    return scopes.subscription_targets(load_scopes(tables, as_of))


def load_audience(tables: TableReader, as_of: datetime) -> Audience:
    """Load the followers and preferences from `tables`, with the targets in scope at `as_of`."""
    return Audience(
        shared(load_targets(tables, as_of), "targets"),
        tables.read(names.USER_SUBSCRIPTIONS),
        tables.read(names.PREFERENCES),
    )


def classify_staged_batches(
    tables: TableReader, *, with_payloads: bool = False
) -> DataFrame:
    """Classify the latest report per key in each staged batch, starting from the stored alert state."""
    staged = tables.read(names.STAGING)
    latest_reports = get_latest_reports(
        staged if with_payloads else strip_payloads(staged), read_catalog(tables)
    )
    return merge.classify_batches(latest_reports, tables.read(names.ALERTS))


def load_staged_changes(tables: TableReader) -> DataFrame:
    """Load the changes from all staged batches, without their payloads."""
    return merge.extract_changes(classify_staged_batches(tables)).drop("payload")


def load_preference_events(tables: TableReader) -> DataFrame:
    return derive_preference_events(
        tables.read(names.REQUESTS), tables.read(names.PREFERENCES)
    )

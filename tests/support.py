"""Helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyherald.plans.specs import load_spec_sql
from skyherald.schemas import SCHEMAS
from skyherald.sources.tables import literal_table

NOON = datetime(2026, 2, 3, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from noon UTC on the test date."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows` using the named table's declared schema."""
    return literal_table(spark, rows, SCHEMAS[name])


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every declared table to `output_dir` as Parquet; those not in `tables` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        fields = [
            field.split() for field in schema_ddl.split(",") if "last_seq" not in field
        ]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all columns, or the given expressions, as tuples sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns or ["*"]))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_with_scan_count(df: DataFrame) -> tuple[list[tuple], int]:
    """Return the collected rows and the number of rows read by the plan's Parquet scans."""

    def count_scanned_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_scanned_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_scanned_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    rows = list(map(tuple, df.collect()))
    return rows, count_scanned_rows(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert multiset equality, comparing JSON by content and key order and doubles to 12 significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_row, rows)) for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def assert_matches_spec(result_df: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that a plan's result matches its SQL spec. An `id` column the spec omits must be unique and non-null."""
    actual = result_df.toArrow()
    expected = query(data_dir, load_spec_sql(spec_name))
    if "id" in actual.column_names and "id" not in expected.column_names:
        assert len(set(actual["id"].drop_null().to_pylist())) == actual.num_rows
        actual = actual.drop_columns("id")
    assert list(map(_field_signature, actual.schema)) == list(
        map(_field_signature, expected.schema)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _field_signature(field: pa.Field) -> tuple[str, int]:
    return field.name, field.type.id


def _normalize_row(row: Mapping) -> tuple:
    return tuple(
        (name, _normalize_value(name, value)) for name, value in sorted(row.items())
    )


def _normalize_value(name: str, value: object) -> object:
    if name == "alerts_json":
        return json.dumps(json.loads(value))
    if isinstance(value, float):
        return float(f"{value:.12g}") if math.isfinite(value) else repr(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return tuple(value) if isinstance(value, list) else value

"""Size-aware broadcast helpers for lookup tables and small batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.session import estimated_bytes, scanned_bytes
from skyherald.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_ROWS = 10_000
MAX_PUSHDOWN_KEYS = 200

# Tables up to this size are faster to join directly than to prefilter.
LARGE_TABLE_BYTES = 32 * 1024 * 1024

# A batch above both this size and this fraction of the tables matches too many rows for prefiltering to help.
SPARSE_BATCH_BYTES = 256 * 1024
SPARSE_BATCH_RATIO = 0.01


def broadcast_if_small(rows: DataFrame, *sources: DataFrame) -> DataFrame:
    """Broadcast a lookup table if the `sources` that bound its size are small; otherwise return it unchanged.

    Spark estimates a join's size as the product of its inputs, so without the hint it would shuffle an
    entire feed to join it with a few rules.
    """
    is_small = sum(map(estimated_bytes, sources)) <= MAX_BROADCAST_BYTES
    return F.broadcast(rows) if is_small else rows


def materialize_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and broadcast a summary if it has few rows; otherwise return it unchanged."""
    arrow_table = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_ROWS:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def shared(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` for reuse within a plan if computing them scans large tables."""
    return materialize(rows, label) if scanned_bytes(rows) > LARGE_TABLE_BYTES else rows


def is_large(*tables: DataFrame) -> bool:
    return sum(map(estimated_bytes, tables)) > LARGE_TABLE_BYTES


def should_broadcast_batch(batch: DataFrame, *tables: DataFrame) -> bool:
    """Return whether `tables` are large and `batch` is small enough to broadcast."""
    return is_large(*tables) and estimated_bytes(batch) <= MAX_BROADCAST_BYTES


def is_sparse_batch(batch: DataFrame, *tables: DataFrame) -> bool:
    """Return whether `batch` is small enough relative to `tables` to justify materializing the matching subset.

    Uses the tables' file sizes, because Spark estimates a join's size as the product of its inputs.
    """
    table_bytes = sum(map(scanned_bytes, tables))
    max_batch_bytes = min(
        MAX_BROADCAST_BYTES, max(SPARSE_BATCH_BYTES, SPARSE_BATCH_RATIO * table_bytes)
    )
    return table_bytes > LARGE_TABLE_BYTES and estimated_bytes(batch) <= max_batch_bytes


def prefilter_by_batch(
    table: DataFrame, batch: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the `table` rows that match `batch`, for use in an outer or anti join.

    These joins cannot broadcast the batch and would shuffle the entire table for a few rows. If the
    batch has few distinct values in the first join key, they are also pushed down to the scan.
    """
    batch_keys = batch.selectExpr(*join_keys)
    if not should_broadcast_batch(batch_keys, table):
        return table
    pushdown_values = [
        value
        for (value,) in batch_keys.select(join_keys[0])
        .dropna()
        .distinct()
        .take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(pushdown_values) <= MAX_PUSHDOWN_KEYS:
        table = table.filter(F.col(join_keys[0]).isin(pushdown_values))
    return table.join(F.broadcast(batch_keys.distinct()), list(join_keys), "left_semi")

"""Surrogate ids that are deterministic across retries and need no central counter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.operators.sequences import Sequences, running_sum

_ID_BUCKETS = 65_536


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers per key, sorted by `order_by`. Scales to keys with any number of rows."""
    counted = (
        Sequences.of(df, keys, order_by).look_back(_earlier=running_sum("1L")).result()
    )
    return counted.selectExpr(
        *df.columns, f"nvl(_earlier, 0) + {start} AS {output_col}"
    )


def fill_missing_ids(
    df: DataFrame, keys: Sequence[str], existing_ids: DataFrame
) -> DataFrame:
    """Replace each null `id` with one greater than all `existing_ids`. Rows with equal `keys` get the same id.

    Keys are hashed into buckets that generate independent, interleaved sequences, so ids are unique
    but not consecutive.
    """
    keys_sql = ", ".join(keys)
    rank_expr = (
        f"dense_rank() OVER (PARTITION BY _lane ORDER BY id NULLS FIRST, {keys_sql})"
    )
    new_id_expr = (
        f"greatest(_highest, 0) + 1 + _lane + ({rank_expr} - 1) * {_ID_BUCKETS}L"
    )
    return (
        df.withColumn(
            "_highest",
            existing_ids.select("id").orderBy(F.desc("id")).limit(1).scalar(),
        )
        .selectExpr("*", f"pmod(xxhash64({keys_sql}), {_ID_BUCKETS}) AS _lane")
        .selectExpr(
            *(f"nvl(id, {new_id_expr}) AS id" if c == "id" else c for c in df.columns)
        )
    )

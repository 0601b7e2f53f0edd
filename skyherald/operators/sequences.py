"""Skew-aware running aggregates and look-backs per key.

A window partitioned by key sorts all of a key's rows in a single task, so this module first counts
rows per key to detect hot keys. If there are none, it uses a plain window. Otherwise it
range-partitions the rows by key and sort order into evenly sized slices, runs the window within
each slice, and then merges in the aggregates carried over from the key's earlier slices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.session import shuffle_partitions
from skyherald.sources.scratch import materialize

SLICE = "_slice"

# A key is hot if its row count exceeds both HOT_KEY_ROWS and HOT_KEY_SKEW_FACTOR times the
# average number of rows per shuffle partition.
HOT_KEY_ROWS = 50_000
HOT_KEY_SKEW_FACTOR = 1
ROWS_PER_SLICE = 4_000_000
MAX_SLICES = 100_000


class RunningAggregate(NamedTuple):
    """SQL templates to aggregate `value` over a window or a whole slice, and to merge two partial results."""

    value: str
    running: str
    of_slice: str
    joined: str


def running_sum(value: str) -> RunningAggregate:
    return RunningAggregate(
        value, "sum({value})", "sum({value})", "coalesce({old} + {new}, {old}, {new})"
    )


def lowest(value: str) -> RunningAggregate:
    return RunningAggregate(
        value, "min({value})", "min({value})", "least({old}, {new})"
    )


def last_non_null(value: str) -> RunningAggregate:
    """Build a running aggregate for the last non-null `value`."""
    slice_template = "max_by({value}, IF(({value}) IS NULL, NULL, struct({order})))"
    return RunningAggregate(
        value, "last({value}, true)", slice_template, "coalesce({new}, {old})"
    )


def slices_needed(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of slices to partition `df` into, or 1 if no key is hot."""
    hottest_key = df.groupBy(*keys).count().orderBy(F.desc("count")).first()
    if hottest_key is None or hottest_key["count"] <= HOT_KEY_ROWS:
        return 1
    row_count = df.count()
    num_partitions = shuffle_partitions(df.sparkSession)
    if hottest_key["count"] <= HOT_KEY_SKEW_FACTOR * row_count / num_partitions:
        return 1
    return min(MAX_SLICES, max(num_partitions, math.ceil(row_count / ROWS_PER_SLICE)))


@dataclass(frozen=True)
class Sequences:
    """A DataFrame treated as one sequence per key, in ascending `order`. Keys must not be null.

    Rows that tie in `order` stay in one slice, so the order should end in a unique column.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int = 1
    is_placed: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
        *,
        distinct: bool = False,
    ) -> Self:
        """Build sequences from `df`, range-partitioning if needed and deduplicating if `distinct` is set.

        Pass `slices` if the `slices_needed` result is already known or is cheaper to compute on a superset.
        """
        slices = slices or slices_needed(df, keys)
        if slices == 1:
            return cls(
                df.repartition(*keys).distinct() if distinct else df, keys, order
            )
        partitioned = (df.distinct() if distinct else df).repartitionByRange(
            slices, *keys, *order
        )
        sliced = materialize(
            partitioned.withColumn(SLICE, F.spark_partition_id()), "slices"
        )
        return cls(sliced, keys, order, slices, is_placed=False)

    @property
    def is_sliced(self) -> bool:
        return self.slices > 1

    def placed(self) -> DataFrame:
        """Return the rows with one partition per slice, avoiding the collisions of hash partitioning."""
        return (
            self.rows
            if self.is_placed
            else self.rows.repartitionById(self.slices, SLICE)
        )

    def look_back(self, **aggregates: RunningAggregate) -> Self:
        """Add one column per aggregate, computed over the key's preceding rows; null if there are none."""
        partition_keys = [*self.keys, SLICE] if self.is_sliced else self.keys
        window = _preceding_rows_window(partition_keys, self.order)
        running_exprs = [
            f"{agg.running.format(value=agg.value)} {window} AS {name}"
            for name, agg in aggregates.items()
        ]
        df = self.placed().selectExpr("*", *running_exprs)
        if self.is_sliced:
            merge_exprs = [
                f"{agg.joined.format(old=f'_old_{name}', new=name)} AS {name}"
                for name, agg in aggregates.items()
            ]
            df = df.join(F.broadcast(self._carries(aggregates)), partition_keys, "left")
            df = df.selectExpr(*self.rows.columns, *merge_exprs)
        return replace(self, rows=df, is_placed=True)

    def result(self) -> DataFrame:
        return self.rows.drop(SLICE) if self.is_sliced else self.rows

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates carried over from earlier slices, per key and slice.

        Only the last key in a slice can continue into the next slice.
        """
        order_by = ", ".join(self.order)
        last_keys = (
            self.rows.groupBy(SLICE)
            .agg(F.max(F.struct(*self.keys)).alias("key"))
            .select("key.*")
        )
        slice_aggs = [
            F.expr(f"{agg.of_slice.format(value=agg.value, order=order_by)} AS {name}")
            for name, agg in aggregates.items()
        ]
        window = _preceding_rows_window(self.keys, [SLICE])
        carry_exprs = [
            f"{agg.running.format(value=name)} {window} AS _old_{name}"
            for name, agg in aggregates.items()
        ]
        return (
            self.rows.join(F.broadcast(last_keys), list(self.keys), "left_semi")
            .groupBy(*self.keys, SLICE)
            .agg(*slice_aggs)
            .selectExpr(
                *self.keys, SLICE, f"count(*) {window} AS _earlier_slices", *carry_exprs
            )
            .filter("_earlier_slices > 0")
        )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )

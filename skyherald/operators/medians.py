"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.operators.broadcasts import materialize_and_broadcast_if_small
from skyherald.operators.sequences import Sequences, running_sum

# percentile_approx has a relative rank error of at most 1 / _ACCURACY; the margin allows five times that.
_ACCURACY = 10_000
_MARGIN = 5 / _ACCURACY


def lower_medians(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the median of `value_col` per key as `output_col`, using the lower middle value for even counts.

    Spark's exact percentile loads a whole group into one task. Instead, approximate percentiles bound
    the median, values outside the bounds are only counted, and only values within them are sorted.
    """
    values = df.selectExpr(key_col, f"{value_col} AS value")
    bounds_expr = f"percentile_approx(value, array({0.5 - _MARGIN}, {0.5 + _MARGIN}), {_ACCURACY})"
    group_bounds = values.groupBy(key_col).agg(
        F.expr(f"{bounds_expr} AS bounds"), F.expr("(count(*) + 1) DIV 2 AS middle")
    )
    value_counts = (
        values.join(materialize_and_broadcast_if_small(group_bounds), key_col)
        .selectExpr("*", "int(value > bounds[1]) - int(value < bounds[0]) AS side")
        .groupBy(
            key_col, "middle", "side", F.expr("IF(side = 0, value, NULL) AS value")
        )
        .count()
    )
    return (
        Sequences.of(value_counts, [key_col], ["side", "value"])
        .look_back(below=running_sum("count"))
        .result()
        .filter("middle - nvl(below, 0) BETWEEN 1 AND count")
        .selectExpr(
            key_col,
            f"nvl(value, raise_error('a median left its bracket')) AS {output_col}",
        )
    )

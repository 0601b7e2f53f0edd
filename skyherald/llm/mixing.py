"""Mixing sources to target weights by repeating and thinning their documents, in SQL alone."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import column
from skyherald.operators.broadcasts import broadcast_if_small
from skyherald.operators.sequences import Sequences, running_sum
from skyherald.sources.scratch import materialize, materialize_with_metrics

# Adds a `weight` to a table with one row per `source` and its `source_size`.
type Weigher = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weigher:
    """Weigh sources by name; None names the null source."""

    def weigh(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> Weigher:
    """Deal the weights of `cycle` to the sources in turn, in code point order with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        keyed = sources.selectExpr(
            "*", "true AS everything", "source IS NULL AS is_unnamed"
        )
        ranked = Sequences.of(
            keyed, ["everything"], ["is_unnamed", "source"]
        ).look_back(before=running_sum("1"))
        turn = F.expr(f"CAST(nvl(before, 0) % {len(cycle)} AS int)")
        weight = F.lit([float(value) for value in cycle])[turn]
        return ranked.result().select(*sources.columns, weight.alias("weight"))

    return weigh


def plan_mix(
    docs: DataFrame,
    weigh: Weigher,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size: Column | None = None,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size`, `target` and `rate`, and its `copies`.

    Sources share `budget_share` of all sizes by weight. No target exceeds `max_rate` times its source;
    the excess is shared by the others. A document gets the whole part of the rate in copies, and one
    more if a hash of `seed`, id and text falls below the fraction. So reruns agree under any
    partitioning, and rows of equal id and text in one source get as many copies.

    `size` defaults to the number of words; pass a token count if there is one. Null sizes and texts
    count zero. Null is a source like any other. Sources without size or positive weight get no copies.
    Documents are not shuffled unless the sources are too many to broadcast.
    """
    size = (
        F.regexp_count(column(text_col), F.lit(_WORD_PATTERN)) if size is None else size
    )
    size = F.coalesce(size.cast("long"), F.lit(0))
    sizes = docs.groupBy(column(source_col).alias("source")).agg(
        F.sum(size).alias("source_size")
    )
    rates = _compute_sampling_rates(
        weigh(materialize(sizes, "sources")), budget_share, max_rate
    )
    draw = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), column(id_col), column(text_col)), 11
        )
        / 2.0**53
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        column(source_col).alias("origin"),
        size.alias("size"),
        draw.alias("draw"),
    )
    rated = rows.join(broadcast_if_small(rates, rates), F.expr("origin <=> source"))
    planned = rated.withColumns(
        {
            "row": F.col("row").dropFields(*_PLAN_COLUMNS),
            "copies": F.expr(
                "CAST(floor(rate) + IF(draw < rate - floor(rate), 1, 0) AS int)"
            ),
        }
    )
    return planned.select("row.*", *_PLAN_COLUMNS)


def explode_copies(planned: DataFrame) -> DataFrame:
    """Each row of a `plan_mix` as often as its `copies` say, with the `copy` counted from zero."""
    wanted = planned.filter("copies > 0").drop("copy")
    return wanted.selectExpr("*", "explode(sequence(0, copies - 1)) AS copy")


def _compute_sampling_rates(
    weighted: DataFrame, budget_share: float, max_rate: float
) -> DataFrame:
    """Raise the size per unit of weight until what the full sources cannot take is all placed."""
    sources, totals = materialize_with_metrics(
        weighted.selectExpr(
            "source", "source_size", "greatest(CAST(weight AS double), 0D) AS weight"
        ),
        "weights",
        size="nvl(sum(source_size), 0)",
    )
    ceiling = F.col("source_size") * float(max_rate)
    level = 0.0
    while True:
        is_full = F.col("weight") * level >= ceiling
        full_size, open_weight = sources.select(
            F.sum(F.when(is_full, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        if not open_weight:
            break
        raised = (budget_share * totals["size"] - max_rate * full_size) / open_weight
        if raised <= level:
            break
        level = raised
    share = F.col("weight") * level
    rate = F.least(
        F.coalesce(F.try_divide(share, "source_size"), F.lit(0.0)),
        F.lit(float(max_rate)),
    )
    targets = sources.select(
        "source",
        "source_size",
        F.least(share, ceiling).alias("target"),
        rate.alias("rate"),
    )
    return materialize(targets, "rates")

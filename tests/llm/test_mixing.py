from collections import Counter
from fractions import Fraction
from itertools import cycle
from math import floor
from random import Random

import pytest
from pyspark.sql import functions as F

from skyherald.llm.mixing import cyclic_weights, explode_copies, named_weights, plan_mix
from tests.llm.support import DOCUMENTS_SCHEMA, table

ROWS_BY_SOURCE = {
    "B": 4000,
    "a": 30,
    "a10": 900,
    "a2": 500,
    "blank": 0,
    "é": 2000,
    "😀": 200,
    None: 1500,
}


def reference_mixing_targets(sizes):
    weights, capped = dict(zip(sizes, cycle((5, 2, 1)))), set()
    while True:
        remaining_budget = sum(sizes.values()) - 3 * sum(
            sizes[source] for source in capped
        )
        budget_per_weight = Fraction(
            remaining_budget,
            sum(weight for source, weight in weights.items() if source not in capped),
        )
        targets = {
            source: (
                3 * size if source in capped else budget_per_weight * weights[source]
            )
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    rows = [
        ("word " * rng.randint(1, 20), source)
        for source, count in ROWS_BY_SOURCE.items()
        for _ in range(count)
    ]
    rows += [(None, "blank"), (" \n", "blank"), (None, "a")]
    return table(
        spark,
        [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )


def test_sampled_source_sizes_approximate_capped_targets(docs):
    plan_rows = plan_mix(docs, cyclic_weights((5, 2, 1))).collect()
    sizes = dict.fromkeys(ROWS_BY_SOURCE, 0)
    sampled_sizes = Counter()
    for row in plan_rows:
        sizes[row.source] += len((row.text or "").split())
        sampled_sizes[row.source] += row.size * row.copies
    targets = reference_mixing_targets(sizes)
    assert len(plan_rows) == docs.count() and targets["a"] == 3 * sizes["a"]
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert floor(row.rate) <= row.copies <= min(floor(row.rate) + 1, 3)
    assert sampled_sizes == pytest.approx(
        {source: float(target) for source, target in targets.items()}, rel=0.08
    )


def test_copies_are_exploded_and_indexed_without_python_udfs(docs):
    plan_df = plan_mix(
        docs, named_weights({"a": 1, None: 1}), size=F.lit(1), budget_share=0.1
    )
    mixed_df = explode_copies(plan_df)
    expected = [
        (row.doc_id, copy_index)
        for row in plan_df.collect()
        for copy_index in range(row.copies)
    ]
    assert sorted(map(tuple, mixed_df.select("doc_id", "copy").collect())) == sorted(
        expected
    )
    assert {row.source for row in mixed_df.collect()} == {"a", None}
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_budget_exceeding_all_caps_gives_every_row_max_copies(spark):
    rows = [(None, "a b", None, "s"), (1, "a", None, "t"), (1, "a", None, "t")]
    plan_df = plan_mix(
        table(spark, rows, DOCUMENTS_SCHEMA), cyclic_weights((5, 2)), budget_share=10
    )
    assert [row.copies for row in plan_df.collect()] == [3, 3, 3]

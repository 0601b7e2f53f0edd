"""Test graph algorithms on the inputs that converge most slowly: chains and cycles."""

import random
from itertools import pairwise

import pytest

from skyherald.operators import graphs
from skyherald.sources.tables import literal_table
from tests.support import collect_sorted_tuples


def test_long_shuffled_chain_is_one_connected_component(spark):
    chain = random.Random(3).sample(range(1, 2001), 2000)
    edges = literal_table(
        spark, [*pairwise(chain), (-1, -2), (-2, -1), (-5, -5)], "a bigint, b bigint"
    )
    assert collect_sorted_tuples(graphs.connected_components(edges)) == [
        (-1, -2),
        *((n, 1) for n in range(2, 2001)),
    ]


def test_bfs_has_no_depth_limit_and_breaks_ties_by_lowest_origin(spark):
    chain = [(101, 1), (100, 1), *pairwise(range(1, 26)), (25, 100), (50, 51)]
    edges = literal_table(spark, chain, "node bigint, next bigint")
    reached = graphs.find_nearest_origins(
        literal_table(spark, [(100,), (101,)], "node bigint"),
        lambda frontier: frontier.join(edges, "node").selectExpr(
            "next AS node", "origin"
        ),
    )
    assert collect_sorted_tuples(reached) == [
        *((n, 100, n) for n in range(1, 26)),
        (100, 100, 0),
        (101, 101, 0),
    ]


def test_page_rank_converges_on_periodic_star_graph(spark):
    spokes = range(1, 4)
    edges = [*((0, n) for n in spokes), *((n, 0) for n in spokes)]
    ranks = graphs.page_rank(
        literal_table(spark, edges, "source bigint, destination bigint")
    )
    hub_score = (0.15 / 4 + 0.85) / 1.85
    scores = [score for _, score in collect_sorted_tuples(ranks, "node", "score")]
    assert scores == pytest.approx([hub_score, *[(1 - hub_score) / 3] * 3], rel=0.005)

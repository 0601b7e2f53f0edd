import numpy as np
import pytest

from skyherald.llm.hnsw import NO_NODE, Graph
from skyherald.llm.neighbours import build_index, search_index
from tests.llm.support import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def find_nearest_neighbours(vectors_df, queries_df, **search_options):
    return sorted(
        map(
            tuple,
            search_index(
                build_index(vectors_df), queries_df, **search_options
            ).collect(),
        )
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_recall_against_brute_force(spark, crowded):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    if crowded:
        vectors[::3] = vectors[0] + 1e-3 * rng.normal(size=(2000, 48))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), block_rows=50
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (query_id, neighbour_id)
        for query_id in range(0, 6000, 50)
        for neighbour_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 6000, 50) for rank in range(1, 6)
    ]
    assert len(
        {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual} & expected
    ) >= 0.97 * len(expected)
    assert [score for *_, score in actual] == pytest.approx(
        [unit_vectors[a] @ unit_vectors[b] for a, _, b, _ in actual], abs=1e-14
    )


def test_duplicate_vectors_are_spread_across_shards_and_ties_break_by_id(spark):
    vectors = [
        [1.0, 2.0] if vec_id % 3 == 0 else [-1.0, vec_id] for vec_id in range(900)
    ]
    vectors_df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    index_df = build_index(vectors_df)
    assert sorted(vec_id for row in index_df.collect() for vec_id in row.ids) == list(
        range(900)
    )
    assert max(len(row.ids) for row in index_df.collect()) < 110
    assert [
        row.vec_id
        for row in sorted(
            search_index(index_df, vectors_df.filter("vec_id = 3")).collect()
        )
    ] == [0, 6, 9, 12, 15]


def test_handles_invalid_duplicate_and_mixed_dimension_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e300]),
        (12, [0.0, 1.0]),
        (12, [1e-300, 0.0]),
    ]
    null_id_and_3d_rows = [
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [-2.0, 0.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, *null_id_and_3d_rows],
        VECTOR_SCHEMA,
    ).selectExpr("*", "1 AS id", "2 AS shard")
    assert find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id <= 10 OR vec_id = 20")
    ) == [
        (10, 1, 12, 1.0),
        (10, 2, 11, pytest.approx(0.5**0.5)),
        (20, 1, 21, -1.0),
    ]


def test_empty_inputs_and_self_match_exclusion(spark):
    df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert (
        find_nearest_neighbours(df, df)
        == find_nearest_neighbours(df.limit(0), df)
        == find_nearest_neighbours(df, df.limit(0))
        == []
    )
    assert find_nearest_neighbours(df, df, exclude_self=False) == [(1, 1, 1, 1.0)]


def test_hnsw_layers_are_valid_and_round_trip_through_flattening():
    vectors = np.random.default_rng(1).normal(size=(700, 8))
    graph = Graph.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), degree=6, beam=24
    )
    assert [layer.shape for layer in graph.layers] == [
        (700, 12),
        (116, 6),
        (19, 6),
        (3, 6),
    ]
    for layer, restored in zip(
        graph.layers,
        Graph.from_flat(graph.vectors, *graph.to_flat(), 6).layers,
        strict=True,
    ):
        assert (layer == restored).all() and layer.max() < len(layer)
        adjacency_lists = [row[row != NO_NODE].tolist() for row in layer]
        assert all(
            row and node not in row and len(set(row)) == len(row)
            for node, row in enumerate(adjacency_lists)
        )

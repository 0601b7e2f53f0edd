"""Approximate nearest neighbour search by cosine similarity, merging results from one HNSW graph per shard.

The index is a plain table with a row per node, so it can be written once and searched many times.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.llm.blocks import column, lengths_to_offsets, positions_within_runs
from skyherald.llm.hnsw import NO_NODE, Graph
from skyherald.sources.scratch import materialize

MIN_SHARDS = 4

_INDEX_SCHEMA = (
    "dimensions int, shard int, node int, degree int, ids array<bigint>, vector array<double>, "
    "neighbours array<int>"
)
_MAX_TASKS = 100_000


def build_index(
    df: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 10_000,
    degree: int = 16,
    beam: int = 64,
) -> DataFrame:
    """Build an index with one row per shard and node, holding its `ids`, `vector` and flat `neighbours` array.

    Rows are hash-partitioned into shards of about `shard_rows`, so a very common vector is spread across
    all shards and stored as one node in each. Duplicate rows are removed. Rows with a null id, or whose
    vector is null, empty, zero or has a null or non-finite component, are dropped. Vectors of different
    dimensions are indexed separately and never compared.
    """
    if not 2 <= degree <= beam:
        raise ValueError("degree must be from 2 up to beam")

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("place", "ascending"), ("id", "ascending")])
        vectors = _to_matrix(shard["vector"])
        unique_idx = np.flatnonzero(
            np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        )
        neighbours, offsets = Graph.build(
            _l2_normalise(vectors[unique_idx]), degree, beam
        ).to_flat()
        nodes = shard.take(unique_idx)
        id_offsets = np.append(unique_idx, len(shard)).astype(np.int32)
        return pa.table(
            {
                "dimensions": nodes["dimensions"],
                "shard": nodes["shard"],
                "node": np.arange(len(nodes), dtype=np.int32),
                "degree": np.full(len(nodes), degree, np.int32),
                "ids": pa.ListArray.from_arrays(
                    id_offsets, shard["id"].combine_chunks()
                ),
                "vector": nodes["vector"],
                "neighbours": pa.ListArray.from_arrays(offsets, neighbours),
            }
        )

    valid_df = materialize(_filter_valid_vectors(df, id_col, vector_col), "vectors")
    sharded_df, n_shards = _assign_partitions(valid_df, "shard", shard_rows, MIN_SHARDS)
    keyed_df = sharded_df.withColumn("place", F.xxhash64("vector")).repartitionById(
        min(n_shards, _MAX_TASKS), "shard"
    )
    return materialize(
        keyed_df.groupBy("dimensions", "shard").applyInArrow(
            build_shard, _INDEX_SCHEMA
        ),
        "index",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    beam: int = 96,
    exclude_self: bool = True,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as query_id, rank, `id_col` and score.

    Ranks start at 1, and the score is the exact cosine similarity. Queries are split into blocks of about
    `block_rows`. Each (block, shard) pair is searched in its own task, which keeps `beam` candidates per
    query; increase `beam` for higher recall. Ties are broken by ascending id. With `exclude_self`, rows
    with the query's own id are excluded. If an id has several vectors, on either side, the highest score
    is used. Queries that `build_index` would drop as invalid return no rows.
    """

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _build_hits_table(
                np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            )
        return _search_shard(
            shard.sort_by("node"), block, k, max(beam, k + 1), exclude_self
        )

    valid_df = materialize(
        _filter_valid_vectors(queries, id_col, vector_col), "queries"
    )
    blocks_df, n_blocks = _assign_partitions(valid_df, "block", block_rows, 1)
    n_shards = index.selectExpr("nvl(max(shard), 0) + 1").first()[0]
    n_tasks = min(n_shards * n_blocks, _MAX_TASKS)
    task_id = F.expr(f"CAST(pmod(shard * {n_blocks}L + block, {n_tasks}) AS int)")
    index_groups, query_groups = (
        df.withColumn(col_name, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1))))
        .withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "dimensions", "shard", "block")
        for df, col_name, n_copies in (
            (index, "block", n_blocks),
            (blocks_df, "shard", n_shards),
        )
    )
    hits_df = index_groups.cogroup(query_groups).applyInArrow(
        search_block, "query_id bigint, id bigint, score double"
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank"
    )
    max_scores_df = hits_df.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return max_scores_df.select(
        "query_id", rank, F.col("id").alias(id_col), "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = "forall(vector, x -> nvl(abs(x) < double('inf'), false))"
    return (
        df.select(
            column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
        )
        .filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .distinct()
        .selectExpr("id", "CAST(vector AS array<double>)", "size(vector) AS dimensions")
    )


def _assign_partitions(
    df: DataFrame, col_name: str, target_rows: int, min_partitions: int
) -> tuple[DataFrame, int]:
    """Add a hash partition id as `col_name`, and return the DataFrame and the number of partitions."""
    n_partitions = max(min_partitions, math.ceil(df.count() / target_rows))
    return (
        df.withColumn(
            col_name,
            F.pmod(F.xxhash64("id", "vector"), F.lit(n_partitions)).cast("int"),
        ),
        n_partitions,
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int, exclude_self: bool
) -> pa.Table:
    vectors = _to_matrix(shard["vector"])
    queries = _to_matrix(block["vector"])
    query_ids = block["id"].to_numpy()
    (neighbours, offsets), (ids, id_offsets) = _flatten_lists(
        shard["neighbours"]
    ), _flatten_lists(shard["ids"])
    graph = Graph.from_flat(
        _l2_normalise(vectors), neighbours, offsets, shard["degree"][0].as_py()
    )
    vectors = _rescale_vectors(vectors)
    queries = _rescale_vectors(queries)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    hits = []
    for query_id, query, nodes in zip(
        query_ids, queries, graph.search(_l2_normalise(queries), beam), strict=True
    ):
        nodes = nodes[nodes != NO_NODE]
        scores = (vectors[nodes] * query).sum(axis=1) / (
            norms[nodes] * np.sqrt((query * query).sum())
        )
        # All ids of a node have the same score, so only the smallest ids can be in the top k.
        counts = np.minimum(id_offsets[nodes + 1] - id_offsets[nodes], k + 1)
        hit_ids = ids[
            np.repeat(id_offsets[nodes], counts) + positions_within_runs(counts)
        ]
        scores = np.repeat(scores, counts)
        order = np.lexsort((hit_ids, -scores))
        order = order[np.sort(np.unique(hit_ids[order], return_index=True)[1])]
        top_idx = (order[hit_ids[order] != query_id] if exclude_self else order)[:k]
        hits.append(
            (np.full(len(top_idx), query_id), hit_ids[top_idx], scores[top_idx])
        )
    return _build_hits_table(*map(np.concatenate, zip(*hits)))


def _build_hits_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "id": ids, "score": scores})


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), lengths_to_offsets(
        combined.value_lengths().to_numpy()
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return _flatten_lists(vectors)[0].reshape(len(vectors), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring; cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

"""Approximate maximum inner product search over a sharded index with one graph per shard.

Vectors have an integer `vec_id` and an array `embedding`. They are hash-partitioned by id, so
shards stay balanced however the vectors cluster. Every query block searches every shard, and only
the top results from each shard are merged.

Rows are dropped if the id or vector is null, or if the vector is zero or contains a null or
non-finite component. Duplicate rows count once. Only vectors of the same dimension are compared.
Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from skyledger.llm import pruned_graph, ragged
from skyledger.llm.frames import checkpoint_and_clean_shuffles
from skyledger.llm.pruned_graph import NO_NODE
from skyledger.session import get_shuffle_partitions

_INDEX_SCHEMA = (
    "dimensions INT, shard BIGINT, node INT, vec_ids ARRAY<BIGINT>, embedding ARRAY<DOUBLE>,"
    " neighbours ARRAY<INT>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BLOCK = 32_768
_QUERY_BATCH_SIZE = 256

# Takes a shard's points, its graph and a query batch; returns the candidate nodes for each query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam_width: int = 64,
    relaxation: float = 1.2,
) -> DataFrame:
    """Index all valid rows in shards of about `shard_rows`. The index can be saved as a table.

    Returns one row per `shard` and `node`, with the `embedding`, the `vec_ids` that share it and
    the node's adjacency list in `neighbours`.
    """
    valid_df = _filter_valid_vectors(vectors)
    num_shards = valid_df.count() // shard_rows + 1

    def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        unique_vectors, node_ids = np.unique(
            _to_embedding_matrix(table), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[order]
        node_ids = np.argsort(order)[node_ids]
        node_ids, vec_ids = np.unique(
            np.column_stack([node_ids, table["vec_id"].to_numpy()]), axis=0
        ).T
        graph = pruned_graph.build(
            pruned_graph.scale_to_float32(unique_vectors),
            degree,
            beam_width,
            relaxation,
        )
        num_nodes, dimensions = unique_vectors.shape
        return pa.table(
            {
                "dimensions": pa.repeat(key[0], num_nodes),
                "shard": pa.repeat(key[1], num_nodes),
                "node": np.arange(num_nodes, dtype=np.int32),
                "vec_ids": _to_list_array(vec_ids, np.bincount(node_ids)),
                "embedding": _to_list_array(
                    unique_vectors.ravel(), np.full(num_nodes, dimensions)
                ),
                "neighbours": _to_list_array(
                    graph[graph != NO_NODE], (graph != NO_NODE).sum(axis=1)
                ),
            }
        )

    sharded_df = valid_df.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards)))
    keys = ["dimensions", "shard"]
    return checkpoint_and_clean_shuffles(
        _spread(sharded_df, keys, num_shards)
        .groupBy(*keys)
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, beam_width: int = 128
) -> DataFrame:
    """Return the approximate top `k` per query: `query_id`, one-based `rank`, `vec_id`, `score`.

    The score is the double-precision inner product of the original vectors, with ties broken by
    the smaller id. A query's own id is excluded. A larger `beam_width` improves recall.
    """
    beam_width = max(beam_width, k + 1)
    return _search_top_k(
        index, queries, k, lambda *args: pruned_graph.search(*args, beam_width)
    )


def recall(
    index: DataFrame, queries: DataFrame, k: int = 20, beam_width: int = 128
) -> float:
    """Return recall@k of `search` against brute force, or 1 if there are no true neighbours."""

    def find_exact_candidates(
        points: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return pruned_graph.brute_force_search(points, query_vectors, k + 1)

    approx_df = search(index, queries, k, beam_width).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    joined_df = _search_top_k(index, queries, k, find_exact_candidates).join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            col("vec_id").cast("long"), col("embedding").cast("ARRAY<DOUBLE>")
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .withColumn("dimensions", size("embedding"))
    )


def _spread(df: DataFrame, keys: list[str], num_groups: int) -> DataFrame:
    """Repartition explicitly so Spark does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        max(num_groups, get_shuffle_partitions(df.sparkSession)), *keys
    )


def _search_top_k(
    index: DataFrame, queries: DataFrame, k: int, find_candidates: _CandidateGenerator
) -> DataFrame:
    queries = checkpoint_and_clean_shuffles(_filter_valid_vectors(queries).distinct())
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = queries.count() // _QUERIES_PER_BLOCK + 1
    replicated_queries = queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    ).withColumn("shard", expr(f"explode(sequence(0L, {num_shards - 1}))"))
    replicated_index = index.withColumn(
        "block", expr(f"explode(sequence(0L, {num_blocks - 1}))")
    )

    def search_shard(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
        if not query_block.num_rows or not nodes.num_rows:
            return _RESULT_SCHEMA.empty_table()
        shard = _Shard(nodes)
        batch_starts = range(0, query_block.num_rows, _QUERY_BATCH_SIZE)
        return pa.concat_tables(
            shard.answer(
                query_block.slice(start, _QUERY_BATCH_SIZE), k, find_candidates
            )
            for start in batch_starts
        )

    keys = ["dimensions", "shard", "block"]
    replicated_queries, replicated_index = (
        _spread(df, keys, num_shards * num_blocks)
        for df in (replicated_queries, replicated_index)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        replicated_queries.groupBy(*keys)
        .cogroup(replicated_index.groupBy(*keys))
        .applyInArrow(search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


class _Shard:
    """One index shard, loaded into NumPy arrays."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self.vectors = _to_embedding_matrix(nodes)
        self.points = pruned_graph.scale_to_float32(self.vectors)
        self.ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
        self.copies = pc.list_value_length(nodes["vec_ids"]).to_numpy()
        self.first_id_at = ragged.lengths_to_offsets(self.copies)[:-1]
        degrees = pc.list_value_length(nodes["neighbours"]).to_numpy()
        self.graph = np.full((nodes.num_rows, degrees.max()), NO_NODE, np.int32)
        edges = pc.list_flatten(nodes["neighbours"]).to_numpy()
        self.graph[ragged.parent_indices(degrees), ragged.concat_ranges(0, degrees)] = (
            edges
        )

    def answer(
        self, queries: pa.Table, k: int, find_candidates: _CandidateGenerator
    ) -> pa.Table:
        """Rerank candidate nodes by exact score and return the top `k` ids for each query."""
        query_vectors = _to_embedding_matrix(queries)
        query_ids = queries["vec_id"].to_numpy()
        candidates = find_candidates(
            self.points,
            self.graph,
            pruned_graph.scale_to_float32(query_vectors, axis=1),
        )
        query_rows = np.nonzero(candidates != NO_NODE)[0]
        node_ids = candidates[candidates != NO_NODE]
        # Sum from left to right so identical vectors get identical scores in every shard.
        scores = np.zeros(len(node_ids))
        for query_component, node_component in zip(query_vectors.T, self.vectors.T):
            scores += query_component[query_rows] * node_component[node_ids]

        # Ids are sorted within a node, so only the first k + 1 matter (one may be the query's own).
        id_counts = np.minimum(self.copies[node_ids], k + 1)
        vec_ids = self.ids[ragged.concat_ranges(self.first_id_at[node_ids], id_counts)]
        query_rows = query_rows.repeat(id_counts)
        scores = scores.repeat(id_counts)
        order = np.lexsort((vec_ids, -scores, query_rows))
        order = order[vec_ids[order] != query_ids[query_rows[order]]]
        top_k = order[
            ragged.concat_ranges(0, np.diff(ragged.run_offsets(query_rows[order]))) < k
        ]
        return pa.table(
            [query_ids[query_rows[top_k]], vec_ids[top_k], scores[top_k]],
            schema=_RESULT_SCHEMA,
        )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(table.num_rows, -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        ragged.lengths_to_offsets(lengths), pa.array(values)
    )

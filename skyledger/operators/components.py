"""Connected components by iterative local contraction.

In each iteration, every task finds the components within its own partition of the edges and picks
a root node for each. A node assigned different roots by different tasks links those roots, and
these links form the much smaller graph for the next iteration. Roots are picked by a hash that is
reseeded every iteration, so even a long chain shrinks by a constant factor each time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.skew import lookup_join
from skyledger.session import pickle_module_by_value
from skyledger.workspace import checkpoint

pickle_module_by_value(__name__)


def connected_components(
    edges_df: DataFrame, locality: str | None = None, edges_per_block: int = 2_000_000
) -> DataFrame:
    """Return the `component` of each `node` in an undirected graph with integer `src` and `dst`.

    A component is identified by one of its nodes. Edges are initially partitioned by the `locality`
    column; a good partition key, such as a map tile, saves most of the iterations. A task processes
    `edges_per_block` edges at a time, and high-degree nodes or dense tiles are split across tasks.
    """
    level_dfs = []
    for seed in count():
        partition_col = locality if locality and seed == 0 else "src"
        find_roots = partial(
            _find_local_roots, seed=seed, edges_per_block=edges_per_block
        )
        local_roots_df = checkpoint(
            edges_df.hint("rebalance", partition_col)
            .selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
            .mapInArrow(find_roots, "node BIGINT, root BIGINT")
        )
        level_dfs.append(
            local_roots_df.groupBy("node").agg(F.min("root").alias("component"))
        )
        # A node has at most one row per block here, regardless of its degree.
        min_root = F.min("root").over(Window.partitionBy("node"))
        root_edges_df = local_roots_df.select("root", min_root).toDF("src", "dst")
        edges_df = checkpoint(root_edges_df.where("src != dst").distinct())
        if edges_df.isEmpty():
            break

    labels_df = level_dfs.pop()
    while level_dfs:
        parent_labels_df = labels_df.selectExpr(
            "node AS component", "component AS _merged"
        )
        joined_df = lookup_join(
            level_dfs.pop(), parent_labels_df, ["component"], "node", "left"
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(_merged, component) AS component"
        )
    return labels_df


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int, edges_per_block: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, edges_per_block):
        endpoints = np.concatenate([block["src"].to_numpy(), block["dst"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        hash_order = np.argsort(hash_array(hash_array(nodes) + np.uint64(seed)))
        src, dst = np.split(np.argsort(hash_order)[node_indices], 2)
        roots = label_components(src, dst, len(nodes))
        yield pa.record_batch(
            {"node": nodes[hash_order], "root": nodes[hash_order[roots]]}
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= block_size:
            yield buffer.slice(0, block_size)
            buffer = buffer.slice(block_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node, indexed from 0, with the smallest node index in its component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent

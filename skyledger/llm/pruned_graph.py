"""A directed neighbour graph over one shard of vectors, built and searched inside a task.

The construction is Vamana (Subramanya et al., "DiskANN", 2019): a greedy search for each new point
proposes neighbours, and robust pruning drops a proposal if a kept neighbour is much closer to it,
which leaves edges in many directions. Searches go by inner product, which is no distance, so
pruning measures between the points' directions. Many searches advance together, one per row of the
arrays.
"""

import numpy as np

from skyledger.llm import ragged

NO_NODE = -1
# Searches start from the first nodes. These are a random choice, so no one cluster holds them all.
_ENTRY_NODES = 16
_EXPANDED_PER_STEP = 4
_ROW_BATCH_SIZE = 256


def scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Vectors scaled to fit single precision: all alike, or with `axis` 1 each query by itself."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def build(points: np.ndarray, degree: int, beam: int, relaxation: float) -> np.ndarray:
    """Each point's neighbours, padded with `NO_NODE`. Points must be in random order.

    Pruning leaves `degree` edges. Edges that point back may add half as many before the next one.
    """
    graph = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    done = 1
    while done < len(points):
        # Points of one batch do not find each other, so a batch stays small beside the graph.
        new = np.arange(
            done, min(done + 1 + min(done // 8, _ROW_BATCH_SIZE), len(points))
        )
        proposed = search(points[:done], graph, points[new], beam)
        graph[new, :degree] = prune(points, new, proposed, degree, relaxation)
        _add_reverse_edges(points, graph, new, degree, relaxation)
        done += len(new)
    return graph


def search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """The `beam` best nodes that each query reaches, best first, padded with `NO_NODE`."""
    parts = range(0, len(queries), _ROW_BATCH_SIZE)
    return np.vstack(
        [
            _beam_search(points, graph, queries[at : at + _ROW_BATCH_SIZE], beam)
            for at in parts
        ]
    )


def brute_force_search(
    points: np.ndarray, queries: np.ndarray, count: int
) -> np.ndarray:
    """Score every point, and give each query those that can be among its `count` best.

    That includes all that rounding could have kept out. The others are `NO_NODE`.
    """
    scores = queries @ points.T
    dimensions = points.shape[1]
    # No component exceeds 1, which bounds the error of a difference of two scores.
    error = dimensions * (dimensions + 3) * np.finfo(np.float32).eps
    last = max(len(points) - count, 0)
    bar = np.partition(scores, last, axis=1)[:, last, None] - error
    return np.where(scores >= bar, np.arange(len(points), dtype=np.int32), NO_NODE)


def prune(
    points: np.ndarray,
    nodes: np.ndarray,
    proposed: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Up to `degree` of each node's proposals, padded with `NO_NODE`.

    Best first, a proposal is kept unless a kept one is closer to it than the node is. Room that is
    left goes to those to which no kept one is closer by the factor `relaxation`.
    """
    scores = (points[proposed] @ points[nodes, :, None])[:, :, 0]
    order = np.argsort(np.where(proposed == NO_NODE, np.inf, -scores), axis=1)
    proposed = np.take_along_axis(proposed, order, axis=1)
    distances = _normalised_pairwise_distances(
        points[np.column_stack([nodes, proposed])]
    )
    from_node = distances[:, 0, 1:]
    between = distances[:, 1:, 1:]

    waiting = proposed != NO_NODE
    from_kept = np.full(proposed.shape, np.inf, np.float32)
    counts = np.zeros(len(nodes), int)
    kept = np.full((len(nodes), degree), NO_NODE, np.int32)
    for factor in (1, relaxation):
        for column in np.flatnonzero(waiting.any(axis=0)):
            diverse = factor * from_kept[:, column] > from_node[:, column]
            rows = np.flatnonzero(waiting[:, column] & diverse & (counts < degree))
            kept[rows, counts[rows]] = proposed[rows, column]
            counts[rows] += 1
            waiting[rows, column] = False
            from_kept[rows] = np.minimum(from_kept[rows], between[rows, column])
    return kept


def _normalised_pairwise_distances(groups: np.ndarray) -> np.ndarray:
    """Within each group, the distances between its points once they are scaled to length 1."""
    products = groups @ groups.swapaxes(1, 2)
    lengths = np.sqrt(np.maximum(products.diagonal(axis1=1, axis2=2), 1e-30))
    return np.sqrt(
        np.maximum(2 - 2 * products / (lengths[:, :, None] * lengths[:, None]), 1e-12)
    )


def _beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    # The last column is where NO_NODE points, so it always counts as seen.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    nodes = np.full((len(queries), beam), NO_NODE, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    unexpanded = np.zeros(nodes.shape, bool)
    entries = np.arange(min(_ENTRY_NODES, len(points)), dtype=np.int32)
    reached = [np.tile(entries, (len(queries), 1))]
    while reached:
        for found in reached:
            found[seen[rows, found]] = NO_NODE
            seen[rows, found] = True
        found = np.hstack(reached)
        fresh = found != NO_NODE
        found_scores = np.full(found.shape, -np.inf, np.float32)
        asking = queries.repeat(fresh.sum(axis=1), axis=0)
        found_scores[fresh] = np.einsum(
            "ij,ij->i", points.take(found[fresh], axis=0), asking
        )

        scores = np.hstack([scores, found_scores])
        best = np.argsort(-scores, axis=1)[:, :beam]
        scores = scores[rows, best]
        nodes = np.hstack([nodes, found])[rows, best]
        unexpanded = np.hstack([unexpanded, fresh])[rows, best]

        reached = []
        while len(reached) < _EXPANDED_PER_STEP and unexpanded.any():
            first = unexpanded.argmax(axis=1)[:, None]
            edges = graph[nodes[rows, first][:, 0]]
            reached.append(np.where(unexpanded[rows, first], edges, NO_NODE))
            unexpanded[rows, first] = False
    return nodes


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add the reverse of the new nodes' edges, and prune the nodes that overflow."""
    row, column = np.nonzero(graph[new] != NO_NODE)
    order = np.argsort(graph[new[row], column], kind="stable")
    sources = new[row][order]
    targets = graph[new[row], column][order]
    targets, arriving = np.unique(targets, return_counts=True)
    width = graph.shape[1]
    had = (graph[targets] != NO_NODE).sum(axis=1)
    lists = np.pad(
        graph[targets], ((0, 0), (0, arriving.max())), constant_values=NO_NODE
    )
    lists[ragged.parent_indices(arriving), ragged.concat_ranges(had, arriving)] = (
        sources
    )

    overflowing = np.flatnonzero(had + arriving > width)
    for at in range(0, len(overflowing), _ROW_BATCH_SIZE):
        rows = overflowing[at : at + _ROW_BATCH_SIZE]
        lists[rows, :degree] = prune(
            points, targets[rows], lists[rows], degree, relaxation
        )
        lists[rows, degree:] = NO_NODE
    graph[targets] = lists[:, :width]

"""Tests for the nearest-neighbour graph index against brute-force search."""

from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from skyledger.llm import pruned_graph
from skyledger.llm.neighbours import build_index, recall, search
from tests.llm.corpora import create_df, add_conflicting_columns

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize("kind", ["uneven lengths", "crowded"])
def test_search_recall_scores_and_ranking(spark, kind):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(3000, 48))
    if kind == "crowded":
        matrix[::3] = matrix[0]
        matrix[1::3] = matrix[1] + 0.02 * matrix[1::3]
    else:
        matrix *= rng.lognormal(0, 0.5, (len(matrix), 1))
    vectors = create_df(spark, list(enumerate(matrix.tolist())), EMBEDDING_SCHEMA)
    index = build_index(vectors, shard_rows=2000)
    queries = vectors.filter("vec_id % 50 = 0")
    assert sorted(n for row in index.collect() for n in row.vec_ids) == list(
        range(len(matrix))
    )

    neighbours_by_query, hits = defaultdict(list), 0
    for row in search(index, queries).orderBy("rank").collect():
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        ranked = sorted((-score, n) for n, score in enumerate(scores) if n != query_id)
        assert (
            len(neighbours) == 20
            and neighbours == sorted(neighbours)
            and {*neighbours} <= {*ranked}
        )
        hits += len({*neighbours} & {*ranked[:20]})
    assert len(neighbours_by_query) == 60 and hits / 1200 >= 0.9
    assert recall(index, queries) == pytest.approx(hits / 1200)


def test_pruning_keeps_one_edge_per_direction_unless_relaxed():
    angles = np.array([0, 0.1, 0.2, -0.3, 1.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    prune = partial(
        pruned_graph.prune, points, np.array([0]), np.array([[4, 3, 2, 1]]), 4
    )
    assert prune(1).tolist() == [[1, 3, -1, -1]]
    assert prune(1.2).tolist() == [[1, 3, 4, -1]]


def test_edge_case_rows_ties_and_conflicting_columns(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (1, [-1e200, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (4, [5.0, 5.0, 5.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors = add_conflicting_columns(create_df(spark, rows, EMBEDDING_SCHEMA))
    neighbours = search(
        build_index(vectors), vectors.filter("vec_id NOT IN (1, 2, 3)")
    ).collect()
    assert sorted(map(tuple, neighbours)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1e200),
    ]


def test_empty_table(spark):
    empty_df = create_df(spark, [], EMBEDDING_SCHEMA)
    assert search(build_index(empty_df), empty_df).collect() == []

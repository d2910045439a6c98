import math

import numpy as np
import pytest

from tests.llm.corpus import documents
from tests.support import collect_tuples
from tillhouse.llm import neighbours
from tillhouse.llm.kmeans_tree import build_kmeans_tree

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=5):
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        scores = [
            (-math.fsum(vector * unit_vectors[query_id]), vec_id)
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def compute_recall(actual, expected):
    retrieved_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return np.mean(
        [(query_id, vec_id) in retrieved_pairs for query_id, _, vec_id, _ in expected]
    )


def assert_matches_exact_neighbours(actual, expected):
    assert sorted(collect_tuples(actual)) == [
        (*match, pytest.approx(score, abs=1e-14)) for *match, score in expected
    ]


def make_clustered_vectors(count, dimension=12):
    rng = np.random.default_rng(1)
    return rng.normal(size=(40, dimension))[
        rng.integers(0, 40, count)
    ] + 0.3 * rng.normal(size=(count, dimension))


def test_best_bin_first_starts_at_query_leaf_and_visits_each_leaf_once():
    vectors = make_clustered_vectors(2000)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = build_kmeans_tree(unit_vectors, leaf_size=20, branching=4, seed=0)
    leaves = tree.leaves_of(unit_vectors)
    assert np.bincount(leaves).max() <= 20
    for query, leaf in zip(unit_vectors[:20], leaves, strict=False):
        visited = list(tree.best_bins(query))
        assert (
            visited[0] == leaf
            and sorted(visited) == np.flatnonzero(tree.child_count == 0).tolist()
        )


def test_probed_leaf_count_grows_with_recall_and_stays_low_on_clustered_vectors(spark):
    vectors = dict(enumerate(make_clustered_vectors(4000).tolist()))
    embeddings_df = documents(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    index = neighbours.build_index(embeddings_df, branching=4, sample_rows=500)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    assert index.leaf_rows.sum() == len(vectors)
    low_recall_leaves, full_recall_leaves = (
        neighbours.calibrate_leaf_count(index, queries_df, 5, recall)
        for recall in (0.5, 1)
    )
    assert (
        low_recall_leaves < full_recall_leaves
        and low_recall_leaves <= np.count_nonzero(index.leaf_rows) / 10
    )
    actual = collect_tuples(neighbours.find_nearest_neighbours(index, queries_df))
    assert (
        compute_recall(actual, brute_force_neighbours(vectors, range(0, 4000, 50)))
        >= 0.95
    )


def test_blocked_search_on_skewed_vectors_breaks_ties_by_smallest_id(spark):
    vectors = {
        vec_id: [0.3] * 12 if vec_id % 3 == 0 else vector
        for vec_id, vector in enumerate(make_clustered_vectors(450).tolist())
    }
    embeddings_df = documents(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    neighbours_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id < 150"),
        recall=1,
        block_rows=16,
    )
    assert_matches_exact_neighbours(
        neighbours_df, brute_force_neighbours(vectors, range(150))
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-1.0, 0.0],
        3: [1e300, 1e300],
        4: [1e-300, 2e-300],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = documents(spark, rows, EMBEDDINGS_SCHEMA)
    assert_matches_exact_neighbours(
        neighbours.find_nearest_neighbours(
            neighbours.build_index(embeddings_df), embeddings_df
        ),
        brute_force_neighbours(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], []), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])]), ([], [(1, [1.0])])],
)
def test_returns_no_neighbours_without_queries_or_candidates(spark, rows, queries):
    index = neighbours.build_index(documents(spark, rows, EMBEDDINGS_SCHEMA))
    assert (
        neighbours.find_nearest_neighbours(
            index, documents(spark, queries, EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )

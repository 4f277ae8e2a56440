"""Tests for nearest-neighbour search on a k-means tree, compared against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from termshift.llm import neighbours
from termshift.llm.kmeans_tree import KMeansTree
from termshift.llm.neighbours import (
    build_index,
    nearest_neighbours,
    filter_valid_vectors,
)
from termshift.llm.queries import embedding_neighbours
from tests.llm.support import table
from tests.support import to_multiset, to_dicts

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(
    result, points: dict[int, np.ndarray], query_ids: list[int], k: int = 10
) -> float:
    """Return recall@k, asserting that the ranks and scores of returned neighbours are exact."""
    rows = sorted(to_dicts(result), key=lambda row: row["rank"])
    hits = 0
    ids = np.array(list(points))
    matrix = np.array(list(points.values()))
    for query_id in query_ids:
        distances = dict(zip(ids, np.linalg.norm(matrix - points[query_id], axis=1)))
        del distances[query_id]
        query_rows = [row for row in rows if row["query_id"] == query_id]
        assert [row["rank"] for row in query_rows] == list(range(1, k + 1))
        expected_scores = sorted(distances[row["vec_id"]] for row in query_rows)
        assert [row["score"] for row in query_rows] == pytest.approx(
            expected_scores, rel=1e-12
        )
        hits += len(
            {row["vec_id"] for row in query_rows}
            & set(sorted(distances, key=distances.get)[:k])
        )
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_traversal_visits_every_leaf_once():
    points = np.random.default_rng(0).normal(size=(800, 6))
    tree = KMeansTree.fit(points, leaf_points=10, branching=4, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins(points[0])) == leaves
    assert len(leaves) >= 80 and set(tree.leaves_of(points)) <= set(leaves)


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = pq.read_table(f"{large_dir}/embeddings.parquet").to_pylist()
    points = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    query_ids = [vec_id for vec_id in points if vec_id % 100 == 0]
    assert recall(embedding_neighbours(spark, large_dir), points, query_ids) >= 0.95


def test_clustered_data_needs_few_probes_and_calibration_generalizes(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(scale=9, size=(30, 12))
    points = dict(
        enumerate(centroids.repeat(100, axis=0) + rng.normal(size=(3000, 12)))
    )
    df = table(
        spark, [(n, point.tolist()) for n, point in points.items()], VECTORS_SCHEMA
    )
    vectors = filter_valid_vectors(df, "vec_id", "embedding")
    index = build_index(vectors, leaf_rows=24, sample_values=1000 * 12)
    assert index.rows.count() == 3000

    queries = vectors.filter("vec_id % 20 = 0")
    low_recall, high_recall = (
        index.calibrate(queries, 10, target_recall, max_queries=50)
        for target_recall in (0.5, 0.95)
    )
    assert low_recall.visits < high_recall.visits < len(index.directory.sizes) / 10
    assert (
        recall(
            index.search(queries, 10, high_recall.visits), points, [*range(0, 3000, 20)]
        )
        >= 0.93
    )


def test_index_shard_is_replicated_only_for_queries_that_probe_it(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = rng.normal(scale=50, size=(20, 4)).repeat(50, axis=0) + rng.random(
        (1000, 4)
    )
    df = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    vectors = filter_valid_vectors(df, "vec_id", "embedding")
    index = build_index(vectors, leaf_rows=24)
    single_block_result = to_multiset(index.search(vectors, 3, visits=2))

    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 20)
    assert to_multiset(index.search(vectors, 3, visits=2)) == single_block_result
    # Replicating the index for every query block would produce 50 copies.
    assert 1000 < index.deal(vectors, 3, visits=2)[0].count() < 5 * 1000
    assert index.deal(vectors.filter("vec_id = 0"), 3, visits=2)[0].count() < 100


def test_splits_large_group_of_identical_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [(n, [1.0, 1.0] if n % 3 == 0 else [n + 5.0, 2.0]) for n in range(600)]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    result = nearest_neighbours(vectors, vectors.filter("vec_id IN (3, 300)"), k=3)
    assert to_multiset(result.select("query_id", "rank", "vec_id", "score")).keys() == {
        *((3, rank, vec_id, 0.0) for rank, vec_id in enumerate([0, 6, 9], 1)),
        *((300, rank, vec_id, 0.0) for rank, vec_id in enumerate([0, 3, 6], 1)),
    }


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (11, [4.0, 4.0]),
        (11, [4.0, 4.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = table(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTORS_SCHEMA
    )
    result = nearest_neighbours(vectors, vectors)
    assert to_multiset(result) == {(10, 1, 11, 5.0, 1.0): 1, (11, 1, 10, 5.0, 1.0): 1}


def test_empty_query_set_returns_no_rows(spark):
    vectors = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert nearest_neighbours(vectors, vectors.filter("vec_id = 2")).collect() == []

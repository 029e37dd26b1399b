"""Tests for approximate nearest neighbour search, using brute-force search as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changewell.llm import neighbours
from changewell.llm.kmeans_tree import KMeansTree
from changewell.llm.neighbours import VectorIndex
from changewell.llm.queries import nearest_neighbours
from tests.compare import to_sorted_tuples
from tests.llm.corpora import read_sample_rows


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(30, 8))[rng.integers(30, size=count)] * 4 + rng.normal(
        size=(count, 8)
    )


def find_exact_neighbours(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        neighbour_ids = [
            n
            for n in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if n != query_id
        ][:k]
        results += [
            (query_id, rank, n, pytest.approx(distances[n], rel=1e-12))
            for rank, n in enumerate(neighbour_ids, 1)
        ]
    return results


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = make_clustered_vectors(500)
    tree = KMeansTree.fit(points, branching=4, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, assigned_leaf in zip(points[:20], tree.leaves_of(points)):
        visited = list(tree.best_bins_first(point))
        assert (visited[0], sorted(visited)) == (assigned_leaf, leaves)


def test_calibration_generalizes_from_sampled_queries_and_prunes_most_leaves(spark):
    vectors = make_clustered_vectors(4000)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    index = VectorIndex.build(
        embeddings_df, sample_rows=1000, branching=4, leaf_size=10
    )
    calibration = index.calibrate(queries_df, k=10, sample_queries=80)
    assert calibration.recall >= 0.95
    assert (
        1 < calibration.leaf_visits < np.count_nonzero(np.diff(index.leaf_offsets)) / 5
    )
    actual = to_sorted_tuples(index.search(queries_df, 10, calibration.leaf_visits))
    assert recall(actual, find_exact_neighbours(vectors, range(0, 4000, 10), 10)) >= 0.9


def test_splits_hot_vector_across_blocks_and_breaks_ties_by_smallest_id(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 5)
    vectors = make_clustered_vectors(600)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 25 = 0"), 10, leaf_visits=999, block_rows=50
    )
    assert to_sorted_tuples(result_df) == find_exact_neighbours(
        vectors, range(0, 600, 25), 10
    )


def test_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(
    spark, small_batches
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (10, [3.0, 0.0]),
        (11, [0.0, 4.0]),
        (11, [0.0, 4.0]),
        (12, [3.0, 4.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), (None, [3.0, 0.5]), *valid_rows]
    )
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(
            ["vector", "leaf", "block", "score", "rank", "query_id"], F.lit("extra")
        )
    )
    assert to_sorted_tuples(
        VectorIndex.build(embeddings_df, leaf_size=1).search(
            embeddings_df, 10, leaf_visits=1
        )
    ) == [
        (10, 1, 12, 4.0),
        (10, 2, 11, 5.0),
        (11, 1, 12, 3.0),
        (11, 2, 10, 5.0),
        (12, 1, 11, 3.0),
        (12, 2, 10, 4.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_query_returns_no_rows_without_candidates_or_query_vectors(
    spark, tmp_path, rows
):
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert nearest_neighbours(spark, str(tmp_path)).isEmpty()


def test_query_meets_recall_target_on_sample_embeddings(spark, large_sample_dir):
    rows = sorted(
        read_sample_rows(large_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result_df = nearest_neighbours(spark, large_sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = to_sorted_tuples(result_df)
    expected = find_exact_neighbours(vectors, range(0, len(rows), 100), 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95

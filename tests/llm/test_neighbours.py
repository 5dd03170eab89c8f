"""Tests for nearest-neighbour search, using brute-force inner products as the reference."""

import numpy as np
import pytest

from tests.llm.corpora import table
from tests.support import assert_same_rows, collect_sorted_rows
from visitloom.llm import queries
from visitloom.llm.hnsw import Graph
from visitloom.llm.neighbours import build_index, search_index

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-np.dot(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -float(score))
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven lengths"])
def test_hnsw_graph_meets_recall_target(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2100, 32))
    if shape == "clustered":
        vectors += 8 * rng.normal(size=(20, 32))[rng.integers(0, 20, 2100)]
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (2100, 1))
    index_vectors, query_vectors = np.split(vectors.astype(np.float32), [2000])
    graph = Graph.build(index_vectors, degree=16, beam=64)
    actual = graph.search(query_vectors, 128)[:, :20]
    expected = np.argsort(-query_vectors @ index_vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids)
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        > 0.95
    )
    assert len(graph.layer_sizes) > 2 and graph.layer(1).max() < graph.layer_sizes[1]


def test_sharded_index_meets_recall_target_with_one_third_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: [1.0] * 16 if vec_id % 3 == 0 else rng.normal(size=16).tolist()
        for vec_id in range(1500)
    }
    embeddings = table(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, shard_rows=500)
    actual = collect_sorted_rows(
        search_index(index, embeddings.filter("vec_id % 20 = 0"), beam=40)
    )
    assert (
        index.count() == 3
        and recall(actual, exact_neighbours(vectors, range(0, 1500, 20), 20)) > 0.97
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {
        -20: [1.0, 0.0],
        1: [0.5, 1.0],
        2: [0.5, -1.0],
        3: [-1e100, 0.0],
        4: [0.5, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [0.5, 1.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    assert_same_rows(
        collect_sorted_rows(search_index(build_index(embeddings), embeddings)),
        exact_neighbours(valid_vectors, valid_vectors, 20),
    )


def test_builtin_query_meets_recall_target(spark, large_data):
    rows = spark.read.parquet(f"{large_data}/embeddings.parquet").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    expected = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(
            collect_sorted_rows(queries.nearest_neighbours(spark, large_data)), expected
        )
        > 0.95
    )


def test_empty_input_returns_no_rows(spark):
    embeddings = table(spark, [], EMBEDDINGS_SCHEMA)
    assert search_index(build_index(embeddings), embeddings).collect() == []

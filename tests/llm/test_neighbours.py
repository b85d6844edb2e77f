import math

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.neighbours import NeighbourIndex
from duebook.llm.router import partition_graph, build_knn_graph
from duebook.sizing import create_local_df
from tests.llm.corpora import assert_same_rows, with_conflicting_columns

VECTORS_DDL = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(40, size=count)] + rng.normal(0, 0.4, (count, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall(results, vectors, query_ids):
    """Return recall@5 against brute-force search, asserting that ranks and scores are exact."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row.query_id == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-14)
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    vectors = generate_clustered_vectors(2000)
    graph = build_knn_graph(vectors)
    partition_ids = partition_graph(vectors, graph, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 210
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_index_trained_on_sample_needs_few_probes_for_clustered_vectors(spark):
    vectors = generate_clustered_vectors(4000)
    vectors_df = create_local_df(spark, list(enumerate(vectors.tolist())), VECTORS_DDL)
    index = NeighbourIndex(vectors_df, sample_rows=1000, block_bytes=10_000)
    probes = index.probes_for(0.95, k=5, trials=100)
    assert index.sizes.sum() == len(vectors) and probes <= len(index.sizes) / 5
    results = index.search(vectors_df.where("vec_id % 20 = 0"), 5, probes).collect()
    assert recall(results, vectors, range(0, len(vectors), 20)) >= 0.9


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = create_local_df(
        spark, [(n, [0.1, 0.7, 0.3]) for n in range(300)], VECTORS_DDL
    )
    result_df = NeighbourIndex(vectors_df).search(
        vectors_df.where("vec_id IN (1, 200)"), k=2, probes=1
    )
    assert_same_rows(
        result_df.drop("score"), [(1, 1, 0), (1, 2, 2), (200, 1, 0), (200, 2, 1)]
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0.0]),
        (2, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = create_local_df(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 3)],
        VECTORS_DDL,
    )
    vectors_df, _ = with_conflicting_columns(vectors_df, "partition", "score")
    result_df = NeighbourIndex(vectors_df).search(
        vectors_df.where("vec_id NOT IN (1, 2)"), k=5, probes=1
    )
    rounded_df = result_df.selectExpr("query_id", "vec_id", "round(score, 9)")
    assert_same_rows(rounded_df, [(0, 1, 0.6), (0, 2, -1.0)])
    for small_df in (vectors_df.limit(0), vectors_df.where("vec_id = 0")):
        index = NeighbourIndex(small_df)
        assert index.search(small_df, 5, index.probes_for(0.9, 5)).count() == 0


def test_query_meets_recall_target(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    rows = (
        queries.read_table(spark, dataset_dir, "embeddings").orderBy("vec_id").collect()
    )
    results = queries.nearest_neighbours(spark, dataset_dir).collect()
    assert (
        recall(
            results, np.array([row.embedding for row in rows]), range(0, len(rows), 50)
        )
        >= 0.9
    )

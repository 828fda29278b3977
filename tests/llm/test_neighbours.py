"""Test LSH forest nearest-neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinelake.llm import queries
from kinelake.llm.neighbours import LSHForest
from tests.builders import to_sorted_tuples
from tests.llm.corpus import read_sample_rows, table


def vectors(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def recall(results, rows, query_stride):
    """Check the ranks and scores of the search results, and return recall@5."""
    points = np.array([vector for _, vector in sorted(rows)])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    results, n_hits = (
        to_sorted_tuples(results, "query_id", "rank", "vec_id", "score"),
        0,
    )
    query_ids = range(0, len(rows), query_stride)
    for query_id in query_ids:
        similarities = points @ points[query_id]
        similarities[query_id] = -np.inf
        _, ranks, ids, scores = map(
            list, zip(*(row for row in results if row[0] == query_id))
        )
        assert ranks == [1, 2, 3, 4, 5] and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[ids], abs=1e-12)
        n_hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return n_hits / (5 * len(query_ids))


@pytest.mark.parametrize(("spread", "most_candidates"), [(0.2, 64), (100, 1024)])
def test_tuning_meets_target_recall_without_exhaustive_search(
    spark, spread, most_candidates
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 32)).repeat(30, axis=0) + rng.normal(
        0, spread, (6000, 32)
    )
    rows = list(enumerate(points.tolist()))
    forest = LSHForest.build(vectors(spark, rows), shard_size=3000)
    queries_df = vectors(spark, rows[::20])
    n_candidates, measured_recall = forest.tune(queries_df, 5)
    assert n_candidates <= most_candidates and measured_recall >= 0.96
    results_df = forest.search(queries_df, 5, n_candidates, block_bytes=30_000)
    assert recall(results_df, rows, 20) == pytest.approx(measured_recall, abs=0.03)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(1, [1.0, 0.0]), (4, [1e300, 0.0]), (3, [1e-300, 0.0])] + [
        (2, [0.0, 1.0])
    ] * 2
    rows += [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
    ]
    forest = LSHForest.build(vectors(spark, rows), shard_size=5)
    results_df = forest.search(
        vectors(spark, rows).filter("vec_id NOT IN (2, 3, 4)"), 5, 1
    )
    assert to_sorted_tuples(results_df) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, 0.0),
    ]


def test_duplicate_vectors_do_not_skew_shards(spark):
    rows = [(i, [0.1, 0.7, -0.3]) for i in range(2000)]
    forest = LSHForest.build(vectors(spark, rows), shard_size=500)
    assert (
        max(
            size
            for (size,) in to_sorted_tuples(forest.shards.select(F.size("vec_ids")))
        )
        < 600
    )
    results_df = forest.search(vectors(spark, rows[2:3]), 3, 10)
    assert to_sorted_tuples(results_df, "rank", "vec_id") == [(1, 0), (2, 1), (3, 3)]


def test_results_are_independent_of_block_size_and_partitioning(spark, configure):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(900, 16)).tolist()))
    vectors_df = vectors(spark, rows)
    queries_df = vectors(spark, rows[::9])
    expected = to_sorted_tuples(
        LSHForest.build(vectors_df, shard_size=300).search(queries_df, 5, 8)
    )
    configure("spark.sql.shuffle.partitions", "3")
    forest = LSHForest.build(vectors_df.repartition(5), shard_size=300)
    assert (
        len(expected) == 500
        and to_sorted_tuples(forest.search(queries_df, 5, 8, block_bytes=5_000))
        == expected
    )


def test_writes_one_row_group_per_shard(spark):
    forest = LSHForest.build(vectors(spark, [(dim, [1.0] * dim) for dim in (1, 2, 3)]))
    (metadata,) = map(pq.read_metadata, forest.shards.inputFiles())
    assert metadata.num_rows == metadata.num_row_groups == 3


def test_empty_query_set_returns_no_results(spark):
    forest = LSHForest.build(vectors(spark, [(1, [1.0])]))
    queries_df = vectors(spark, [])
    assert (
        forest.tune(queries_df, 5)[1] == 1 and forest.search(queries_df, 5, 5).isEmpty()
    )


def test_empty_index_returns_no_results(spark):
    forest = LSHForest.build(vectors(spark, []))
    queries_df = vectors(spark, [(1, [1.0])])
    n_candidates, measured_recall = forest.tune(queries_df, 5)
    assert measured_recall == 1 and forest.search(queries_df, 5, n_candidates).isEmpty()


def test_query_recall_is_at_least_90_percent(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert recall(queries.nearest_neighbours(spark, sample_dir), rows, 50) >= 0.9

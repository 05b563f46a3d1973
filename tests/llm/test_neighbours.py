"""Test collision-counting nearest-neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from specimill.llm import neighbours, queries
from specimill.llm.neighbours import CollisionSearchConfig, nearest_neighbours
from tests.llm.samples import make_dataframe, read_table_rows

VECTORS_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
)


def recall(actual, rows, k=10):
    """Return recall@k, asserting that scores and ordering are exact regardless of recall."""
    points, hits, total = dict(rows), 0, 0
    for query_id in (vec_id for vec_id in points if vec_id % 100 == 0):
        ranked = sorted(
            (math.dist(points[query_id], points[vec_id]), vec_id)
            for vec_id in points
            if vec_id != query_id
        )
        results = sorted(
            (row for row in actual if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in results] == list(range(1, k + 1))
        assert results == sorted(results, key=lambda row: (row.score, row.vec_id))
        true_scores = [
            math.dist(points[query_id], points[row.vec_id]) for row in results
        ]
        assert [row.score for row in results] == pytest.approx(
            true_scores, rel=1e-12, abs=0
        )
        hits += len(
            {vec_id for _, vec_id in ranked[:k]} & {row.vec_id for row in results}
        )
        total += k
    return hits / total


@pytest.mark.parametrize("scale", [1e-12, 1e12])
def test_recall_over_many_shards_and_blocks_at_any_scale(scattered_spark, scale):
    rng = np.random.default_rng(5)
    centres = 9 * rng.normal(size=(7, 24))
    points = rng.normal(size=(2000, 24)) + centres[np.arange(2000) % 7]
    rows = list(enumerate((scale * points).astype(np.float32).tolist()))
    vectors_df = make_dataframe(scattered_spark, rows, VECTORS_SCHEMA)
    config = CollisionSearchConfig(shard_rows=700, block_queries=4)
    actual_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 100 = 0"), search=config
    )
    assert recall(actual_df.collect(), rows) >= 0.95


def test_prunes_most_vectors_before_verification(monkeypatch):
    original_verify = neighbours._QuerySearchState._verify
    verified_counts = []

    def verify_spy(state, rows):
        verified_counts.append(len(rows))
        original_verify(state, rows)

    monkeypatch.setattr(neighbours._QuerySearchState, "_verify", verify_spy)
    ids = np.arange(10_000)
    points = np.random.default_rng(6).normal(size=(10_000, 12))
    neighbours._ProjectionIndex(ids, points, CollisionSearchConfig()).nearest(
        ids[:20], points[:20], 10
    )
    assert sum(verified_counts) < 0.05 * 20 * len(ids)


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    rows = [(i, [1.0, 2.0] if i % 3 else [i, 0.5]) for i in range(600)]
    vectors_df = make_dataframe(spark, rows, VECTORS_SCHEMA)
    config = CollisionSearchConfig(shard_rows=100)
    actual = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 2"), 3, config
    ).collect()
    assert sorted(actual) == [(2, 1, 1, 0), (2, 2, 4, 0), (2, 3, 5, 0)]


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (2, [5.0, 0.0]),
        (3, [1.0]),
    ]
    vectors_df = make_dataframe(
        spark,
        [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)],
        VECTORS_SCHEMA,
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IS DISTINCT FROM 2")
    ).collect()
    assert sorted(actual) == [
        (0, 1, 1, 3),
        (0, 2, 1, 3),
        (0, 3, 2, 4),
        (1, 1, 0, 3),
        (1, 2, 2, 5),
    ]


def test_empty_tables(spark):
    empty_df = make_dataframe(spark, [], VECTORS_SCHEMA)
    single_row_df = make_dataframe(spark, [(0, [1.0])], VECTORS_SCHEMA)
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )


def test_query_recall(spark, data_root):
    folder = str(data_root / "sf0.1")
    actual_df = queries.nearest_vectors(spark, folder)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(
            actual_df.collect(),
            read_table_rows(folder, "embeddings", "vec_id", "embedding"),
        )
        >= 0.95
    )

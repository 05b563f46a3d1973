"""Test error bounds on inputs large enough for sampling and sketches to be approximate."""

from __future__ import annotations

from pyspark.sql import functions as F

from specimill.operators import estimates
from tests.helpers import as_dict

ROW_COUNT = 400_000


def test_sampled_split_points_are_within_one_percent(spark):
    ids_df = spark.range(ROW_COUNT).select(F.format_string("%06d", "id").alias("id"))
    splits = sorted(estimates.key_split_points(ids_df, modulus=1, ranges=16).collect())
    assert [row[:3] for row in splits] == [
        (0, split_no, ROW_COUNT) for split_no in range(1, 16)
    ]
    for row in splits:
        rank = int(row.split_key.removeprefix("0:")) + 1
        assert abs(rank - row.split_no * ROW_COUNT / 16) <= 0.01 * ROW_COUNT


def test_size_percentiles_are_within_tolerance_and_max_is_exact(spark):
    size = F.when(F.col("id") == 0, 5000).otherwise(F.col("id") % 1000).cast("int")
    pairs_df = spark.range(ROW_COUNT).withColumns(
        {"co": F.repeat(F.lit("é"), size), "es": F.lit(None)}
    )
    sizes = as_dict(
        estimates.size_quantiles(pairs_df, [50, 99, 100]).select("pct", "size_bytes")
    )
    assert (
        abs(sizes[50] - 1000) <= 2
        and abs(sizes[99] - 1980) <= 2
        and sizes[100] == 10_000
    )


def test_cardinality_is_within_five_percent_and_counts_empty_strings(spark):
    content_expr = (
        "struct(id AS unique, id % 5000 AS repeated, if(id < 9, '', NULL) AS empty)"
    )
    typed_df = spark.range(ROW_COUNT).withColumn("content", F.expr(content_expr))
    stats_by_field = {
        row.field: row for row in estimates.field_cardinality(typed_df).collect()
    }
    expected = [
        ("unique", ROW_COUNT, ROW_COUNT),
        ("repeated", ROW_COUNT, 5000),
        ("empty", 9, 1),
    ]
    for name, non_null_count, distinct_count in expected:
        assert stats_by_field[name].filled == non_null_count
        assert (
            abs(stats_by_field[name].distinct_values - distinct_count)
            <= 0.05 * distinct_count
        )


def test_detects_hot_keys_among_many_rare_keys(spark):
    id_expr = """CASE WHEN id % 200 = 1 THEN 'steady' WHEN id % 3 = 0 THEN 'hot'
                         WHEN id < 3100 THEN 'burst' WHEN id < 5000 THEN 'warm'
                         ELSE string(id) END"""
    requests_df = spark.range(ROW_COUNT).withColumn("object_id", F.expr(id_expr))
    hot_counts = as_dict(
        estimates.find_hot_objects(requests_df, modulus=3, min_share=0.005).drop("salt")
    )
    assert (
        hot_counts.keys() == {"steady", "hot", "burst"}
        and hot_counts["steady"] == ROW_COUNT / 200
    )

"""Estimates for load planning, computed from fixed-size samples and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimill.functions import keys
from specimill.operators import pairing

# At this sample size, a rank error of 1% is more than six standard deviations.
_SAMPLED_KEYS_PER_SALT = 100_000
_SAMPLING_HASH_RANGE = 2**53
# The relative rank error is bounded by 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def key_split_points(ids: DataFrame, modulus: int, ranges: int) -> DataFrame:
    """Estimate the ``ranges - 1`` keys that evenly split each salt's distinct ``id`` values.

    Spark's quantile sketches do not support strings, so this uses quantiles of a hash-based sample.
    """
    salted = ids.select("id", keys.salt(F.col("id"), modulus).alias("salt"))
    salt_counts = salted.groupBy("salt").agg(F.count("*").alias("salt_keys"))
    is_sampled = F.pmod(
        F.xxhash64("id"), _SAMPLING_HASH_RANGE
    ) / _SAMPLING_HASH_RANGE < _SAMPLED_KEYS_PER_SALT / F.col("salt_keys")
    salt_window = Window.partitionBy("salt")
    ranked = (
        salted.join(F.broadcast(salt_counts.limit(modulus)), "salt")
        .where(is_sampled)
        .withColumns(
            {
                "rank": F.row_number().over(salt_window.orderBy("id")),
                "drawn": F.count("*").over(salt_window),
            }
        )
    )
    split_numbers = F.filter(
        F.sequence(F.lit(1), F.lit(ranges)),
        lambda split: (split < ranges)
        & (F.ceil(split * F.col("drawn") / ranges) == F.col("rank")),
    )
    split_key = keys.salted_key(F.col("salt"), F.col("id"), keys.salt_width(modulus))
    return ranked.select(
        "salt",
        F.explode(split_numbers).alias("split_no"),
        "salt_keys",
        split_key.alias("split_key"),
    )


def size_quantiles(pairs: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the UTF-8 byte sizes of ``co`` and ``es``. The 100th is exact."""
    sizes = pairs.selectExpr(
        "bigint(octet_length(co)) AS co", "bigint(octet_length(es)) AS es"
    )
    probabilities = [percent / 100 for percent in percents]
    summary = (
        sizes.unpivot([], None, "pair_column", "size")
        .dropna()
        .groupBy("pair_column")
        .agg(
            F.count("*").alias("value_count"),
            F.max("size").alias("largest"),
            F.percentile_approx("size", probabilities, _QUANTILE_ACCURACY).alias(
                "sizes"
            ),
        )
    )
    size_by_percent = F.map_from_arrays(F.lit(list(percents)), "sizes")
    size = F.when(F.col("pct") == 100, F.col("largest")).otherwise(F.col("size"))
    return summary.select("*", F.explode(size_by_percent).alias("pct", "size")).select(
        "pair_column", "pct", "value_count", size.alias("size_bytes")
    )


def field_cardinality(typed_objects: DataFrame) -> DataFrame:
    """Return each content field's populated row count (``filled``) and estimated distinct count."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("field_text"), _HLL_REGISTER_BITS)
    return (
        pairing.content_fields(typed_objects)
        .groupBy("field")
        .agg(
            F.count("*").alias("filled"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias(
                "distinct_values"
            ),
        )
    )


def find_hot_objects(requests: DataFrame, modulus: int, min_share: float) -> DataFrame:
    """Return ids with at least ``min_share`` of all request rows, with ``salt`` and ``requests``.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives.
    Only those candidates are counted, so the long tail of ids is never shuffled.
    """
    ids = requests.select("object_id").dropna()
    candidates = ids.freqItems(["object_id"], min_share / 2).first()[0]
    return (
        ids.where(F.col("object_id").isin(candidates))
        .groupBy("object_id")
        .agg(F.count("*").alias("requests"))
        .where(F.try_divide("requests", F.lit(ids.count())) >= min_share)
        .select(
            "object_id",
            keys.salt(F.col("object_id"), modulus).alias("salt"),
            "requests",
        )
    )

"""Grouping, ranking and join helpers that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimill.scratch import materialize

# Spark's default maximum rank for pushing a window group limit below the shuffle.
LEADING_ROWS = 1000

_SHARES_PER_GROUP = 256
_LANES_PER_CORE = 4
_MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key by ``order``, or an arbitrary row if no order is given.

    Spark also applies the limit before the shuffle, so each input partition sends one row per key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order or keys))
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def with_ordered_blocks(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition rows by a total order into similarly sized blocks, numbered in ``block``.

    A window partitioned by group *and* block stays small regardless of group size. The
    contribution of a group's earlier blocks can then be computed from one summary row per block.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def rank_within_group(df: DataFrame, group_col: str, *order: Column | str) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    Null keys form their own group. ``order`` must be a total order within each group.
    """
    blocks = with_ordered_blocks(df, group_col, *order).withColumn(
        "_group", F.struct(group_col)
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        blocks.groupBy("_group", "block")
        .count()
        .select(
            "_group",
            "block",
            (F.sum("count").over(group_window.orderBy("block")) - F.col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("_group", "block").orderBy(*order)
    )
    return (
        blocks.withColumn("rank", rank_in_block)
        .join(offsets, ["_group", "block"])
        .withColumn("rank", F.col("_before") + F.col("rank"))
        .drop("_group", "block", "_before")
    )


def top_n_candidates(df: DataFrame, group_col: str, *order: Column | str) -> DataFrame:
    """Return a small superset of each group's top ``LEADING_ROWS`` rows.

    Spark applies the limit before the shuffle, and each group's input partitions are spread across
    many tasks.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "_share").orderBy(*order)
    )
    return (
        df.withColumn("_share", F.spark_partition_id() % _SHARES_PER_GROUP)
        .withColumn("_place", row_number)
        .where(F.col("_place") <= LEADING_ROWS)
        .drop("_share", "_place")
    )


def with_skew_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt column, ``lane``, by hashing ``spread_by`` into a few buckets per core.

    Joining on a key *and* the salt spreads the rows of a hot key across the whole cluster.
    """
    num_buckets = df.sparkSession.sparkContext.defaultParallelism * _LANES_PER_CORE
    return df.withColumn("lane", F.pmod(F.xxhash64(spread_by), num_buckets))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a lookup table's measured size is small; otherwise return it as is.

    Intended for the type and search tables, where a few hot keys match nearly every row.
    """
    (size_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if (size_bytes or 0) <= _MAX_BROADCAST_BYTES else df

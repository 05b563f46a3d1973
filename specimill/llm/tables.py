"""Corpus table readers and the training/held-out document split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from specimill.sources.tables import table_path, repartition_small_input


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small inputs to parallelize expensive per-row work."""
    return repartition_small_input(read(spark, data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out third, which must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect model rows that every task will load, raising if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description} do not fit into a task")
    return rows

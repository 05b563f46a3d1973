"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from specimill import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="specimill-"))
        root = sc.getCheckpointDir()
    return files.unique_child_path(
        f"{root.rstrip('/')}/specimill-{sc.applicationId}", label
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch table, and return that table.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics: a later join broadcasts the table if it is small, and otherwise has a plain
    scan on that side, which is the plan shape AQE needs to split skewed partitions.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    with _shuffle_cleanup_enabled(spark):
        rows.write.mode("errorifexists").parquet(path)
    _tables_in_scope.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a write's shuffle files as soon as it ends, since they are never reused."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created within this scope.

    Wrap a whole job or micro-batch in this; DataFrames created inside must not be used afterwards.
    """
    table_paths: list[str] = []
    token = _tables_in_scope.set(table_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in table_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)

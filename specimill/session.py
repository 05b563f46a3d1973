"""Spark session configuration for command-line jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

# Results do not depend on any of these; they only make the jobs faster or quieter.
SETTINGS = {
    # Split join partitions skewed by one dataset or name, even if that costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold hundreds of kilobytes of JSON, so the default batch size of 4096 is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # zstd compresses JSON to a third of the size the default codec does, at the same speed.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.hadoop.parquet.compression.codec.zstd.level": "1",
    # One job owns the session. Disabling isolation lets its micro-batches share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# JSON parsing allocates short-lived objects, which the parallel GC handles best.
_LOCAL_JVM_OPTIONS = [
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=256m",
    "-XX:ReservedCodeCacheSize=512m",
    "-Xmn2g",
]


def session_builder(app_name: str = "specimill") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving master and resources unset."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def catalog_settings(metastore: str | None = None) -> dict[str, str]:
    """Return the Spark settings for resolving database names through a Hive metastore.

    Use the given metastore URIs, or fall back to a ``hive-site.xml`` on Spark's config search path.
    With neither, return no settings so that names resolve in the session catalog: enabling Hive
    support would only create an embedded metastore in the working directory.
    """
    hive_conf = {"spark.sql.catalogImplementation": "hive"}
    if metastore:
        return hive_conf | {"spark.hadoop.hive.metastore.uris": metastore}
    env_subdirs = dict(
        SPARK_CONF_DIR="", HADOOP_CONF_DIR="", YARN_CONF_DIR="", SPARK_HOME="conf"
    )
    conf_dirs = [
        Path(os.environ[var], subdir)
        for var, subdir in env_subdirs.items()
        if var in os.environ
    ]
    return (
        hive_conf
        if any((d / "hive-site.xml").is_file() for d in [Path(), *conf_dirs])
        else {}
    )


def local_session_builder(cores: int, memory_gb: int = 8) -> SparkSession.Builder:
    """Return a ``session_builder`` configured for local mode."""
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", f"{memory_gb}g")
        .config("spark.driver.extraJavaOptions", " ".join(_LOCAL_JVM_OPTIONS))
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.ui.showConsoleProgress", False)
    )

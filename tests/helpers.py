"""Helpers for building test inputs and inspecting outputs."""

from __future__ import annotations

import inspect
import pkgutil
from importlib import import_module
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from specimill import queries


def all_queries():
    """Return all public query functions that take ``spark`` and ``data_dir``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each of ``values`` and collect the results."""
    array_col = F.lit(values).cast(f"array<{data_type}>")
    df = spark.range(1).select(F.explode(array_col).alias("value"))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def as_dict(df):
    """Collect a key-value DataFrame into a dictionary, asserting that the keys are unique."""
    pairs = [tuple(row) for row in df.collect()]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def to_local_path(path):
    """Convert a Spark path to a local filesystem path."""
    return Path(str(path).removeprefix("file:"))


def parquet_files(folder):
    """Read each non-empty Parquet file under ``folder`` with PyArrow, keyed by path."""
    tables = {
        path: pq.ParquetFile(path).read()
        for path in to_local_path(folder).rglob("*.parquet")
    }
    return {path: table for path, table in tables.items() if len(table)}


def assert_sorted_and_disjoint(folder):
    """Assert that each file is sorted by ``row_key`` and that key ranges do not overlap."""
    file_keys = sorted(
        table["row_key"].to_pylist() for table in parquet_files(folder).values()
    )
    assert all(keys == sorted(keys) for keys in file_keys)
    assert all(
        previous[-1] < current[0] for previous, current in zip(file_keys, file_keys[1:])
    )

"""Cell files: objects keyed by salted row key, sorted and partitioned by the store's key ranges."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specimill import files
from specimill.sources.tables import compressed_parquet_writer

# The column family and qualifier of the single cell that stores a row's object.
COLUMN_FAMILY = "m"
QUALIFIER = "m"

CELL_COLUMNS = ("row_key", "column_family", "qualifier", "cell_value")

_LAYOUT_FILE = "_layout.json"

# Cells take about ten times as much space in memory as on disk.
_SORTABLE_BYTES = 32 * 1024 * 1024
_MIN_SPLITS = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class CellFiles:
    """A fully written folder of cell files, for a store with ``regions`` salt buckets."""

    cells: DataFrame
    regions: int


def write_cells(
    cells: DataFrame, folder: str, regions: int, file_per_salt: bool = False
) -> None:
    """Write ``salt``, ``row_key`` and ``cell_value`` rows to a new folder.

    If keys may be duplicated, rows also need a ``write_order`` so that a load can pick the latest.

    Each file contains one salt and is sorted by key bytes; key ranges do not overlap across files.
    Salts are range-partitioned by data volume, so write parallelism is not limited to the number
    of regions. ``file_per_salt`` disables this, for stores with many small regions.
    """
    if file_per_salt:
        partitioned_df = cells.repartitionById(regions, "salt")
    else:
        partitioned_df = cells.repartitionByRange("row_key")
    binary_df = partitioned_df.withColumns(
        {
            "row_key": F.col("row_key").cast("binary"),
            "column_family": F.lit(COLUMN_FAMILY.encode()),
            "qualifier": F.lit(QUALIFIER.encode()),
            "cell_value": F.col("cell_value").cast("binary"),
        }
    )
    writer = compressed_parquet_writer(
        binary_df.sortWithinPartitions("salt", "row_key")
    )
    writer.mode("errorifexists").partitionBy("salt").parquet(folder)
    layout = {"regions": regions, "schema": binary_df.schema.jsonValue()}
    files.write_json(cells.sparkSession, f"{folder}/{_LAYOUT_FILE}", layout)


def read_cells(spark: SparkSession, folder: str) -> CellFiles:
    """Read cell files, casting the cell columns to strings. Raises if the write never completed."""
    if not files.exists(spark, f"{folder}/{_LAYOUT_FILE}"):
        raise FileNotFoundError(f"{folder} holds no finished cell files")
    layout = files.read_json(spark, f"{folder}/{_LAYOUT_FILE}")
    binary_df = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(folder)
    string_columns = {name: F.col(name).cast("string") for name in CELL_COLUMNS}
    return CellFiles(binary_df.withColumns(string_columns), layout["regions"])


@contextmanager
def sortable_splits(spark: SparkSession, folder: str) -> Iterator[None]:
    """Temporarily size input splits so that tasks can sort the folder's cells without spilling."""
    original_setting = spark.conf.get(_MIN_SPLITS, None)
    current_splits = int(original_setting or spark.sparkContext.defaultParallelism)
    required_splits = files.size_in_bytes(spark, folder) // _SORTABLE_BYTES + 1
    spark.conf.set(_MIN_SPLITS, max(current_splits, required_splits))
    try:
        yield
    finally:
        if original_setting:
            spark.conf.set(_MIN_SPLITS, original_setting)
        else:
            spark.conf.unset(_MIN_SPLITS)

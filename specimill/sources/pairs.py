"""Pair files: each row holds an object (``co``) and its search document (``es``) as JSON strings.

The store and index are loaded from the same pairs, so their timestamps and transaction ids stay
consistent however often either load is rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill import files
from specimill.sources.tables import SCHEMAS, repartition_small_input

# Formats that store column names. Spark has Avro built in, but its short name only resolves
# if an additional package is installed.
PAIR_FORMATS = {
    "parquet": "parquet",
    "orc": "orc",
    "json": "json",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}
_NESTED_MARKER_FILE = "_NESTED"


def write_pairs(
    pairs_df: DataFrame, folder: str, file_format: str = "parquet", nested: bool = False
) -> None:
    """Write ``co`` and ``es`` to a folder that must not exist yet, with a marker file if ``nested``."""
    pairs_df.select("co", "es").write.format(_get_data_source(file_format)).mode(
        "errorifexists"
    ).save(folder)
    if nested:
        files.write_bytes(pairs_df.sparkSession, f"{folder}/{_NESTED_MARKER_FILE}", b"")


def has_nested_pairs(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's documents include content from arrays and nested objects."""
    return files.exists(spark, f"{folder}/{_NESTED_MARKER_FILE}")


def read_pairs(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``pair_seq``, ``co`` and ``es``, adding a ``write_order`` that is greater for later pairs.

    Pairs without a ``pair_seq`` are ordered by file path and then by position in the file, so all
    readers agree on the latest pair for each id.
    """
    reader = spark.read.format(_get_data_source(file_format)).schema(
        SCHEMAS["object_pairs"]
    )
    file_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    write_order = F.struct(
        "pair_seq", F.when(F.isnull("pair_seq"), file_position).alias("place")
    )
    pairs_df = reader.load(folder, recursiveFileLookup=True).withColumn(
        "write_order", write_order
    )
    return repartition_small_input(pairs_df)


def _get_data_source(file_format: str) -> str:
    if file_format not in PAIR_FORMATS:
        raise ValueError(
            f"Pair files are one of {', '.join(PAIR_FORMATS)}, not {file_format!r}"
        )
    return PAIR_FORMATS[file_format]

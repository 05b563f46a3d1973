"""Persist a Bloom filter of the store's ids, so later batches can cheaply rule out absent ids."""

from __future__ import annotations

from pyspark.sql import SparkSession

from specimill import files
from specimill.operators import lookups
from specimill.operators.prefilter import BLOCK_SCHEMA, IdBloomFilter
from specimill.sources.stores import ObjectStore

_SETTINGS_FILE = "_filter.json"
_BLOCKS_PER_FILE = 100_000


def write_id_filter(store: ObjectStore, target: str) -> None:
    """Write a Bloom filter of the ids in the store, using just over two bytes per id."""
    rows = store.read()
    bloom_filter = IdBloomFilter.build(
        lookups.get_existing_ids(rows, store.modulus), "id", rows.count()
    )
    file_count = 1 + bloom_filter.block_count // _BLOCKS_PER_FILE
    bloom_filter.blocks.coalesce(file_count).write.mode("errorifexists").parquet(target)
    files.write_json(
        store.spark,
        f"{target}/{_SETTINGS_FILE}",
        {"block_count": bloom_filter.block_count},
    )


def read_id_filter(spark: SparkSession, folder: str) -> IdBloomFilter:
    """Read a Bloom filter written by ``write_id_filter``."""
    block_count = files.read_json(spark, f"{folder}/{_SETTINGS_FILE}")["block_count"]
    return IdBloomFilter(spark.read.schema(BLOCK_SCHEMA).parquet(folder), block_count)

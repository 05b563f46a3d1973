"""Tests for backfill write and shuffle volume under Spark's default configuration."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from specimill.model import SPECIMEN_BASIS
from specimill.operators import staged
from specimill.plans import loading
from specimill.plans.backfill import Backfill, BackfillConfig
from specimill.queries.workspace import LATER_LOAD_STAMP, INITIAL_LOAD_STAMP, Workspace
from specimill.sources import cells
from specimill.sources.stores import ObjectStore
from tests.helpers import to_local_path, parquet_files


@pytest.fixture
def plain(spark, odd):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    return Workspace(session, odd.folder)


def get_compression_codecs(folder, pattern):
    footers = [
        pq.read_metadata(p)
        for p in to_local_path(folder).glob(f"{pattern}/**/*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return {
        group.column(i).compression
        for group in row_groups
        for i in range(group.num_columns)
    }


def make_incompressible_rows(spark, num_rows, partitions):
    """Generate IDs with synthetic JSON of hash digests, about 520 bytes each under any codec."""
    key = F.col("id").cast("string")
    digests = F.array(*(F.sha2(F.concat(key, F.lit(f"/{i}")), 512) for i in range(8)))
    text = F.to_json(F.struct(key.alias("id"), digests.alias("digests")))
    return spark.range(num_rows, numPartitions=partitions).select(
        key.alias("id"), text.alias("co")
    )


def test_resumed_backfill_uses_zstd_for_staging_and_target_tables(plain):
    config = BackfillConfig(
        plain.database, plain.store.path, plain.index.path, plain.path("work")
    )
    interrupted_backfill = Backfill(plain.spark, config)
    interrupted_backfill.write_pairs(INITIAL_LOAD_STAMP)
    interrupted_backfill.load_store(salts=[0])
    Backfill(plain.spark, config).run(LATER_LOAD_STAMP)
    for stage in ("pairs-*", "cells-*"):
        assert get_compression_codecs(config.work_folder, stage) == {"ZSTD"}
    for table in (config.store, config.index):
        assert get_compression_codecs(table, "data/changes-*") == {"ZSTD"}


def test_recreated_store_and_index_use_zstd(plain):
    folders = map(plain.path, ("store", "index", "work"))
    config = BackfillConfig(plain.database, *folders, recreate=True)
    Backfill(plain.spark, config).run(INITIAL_LOAD_STAMP)
    for table in (config.store, config.index):
        assert get_compression_codecs(table, "data/base-*") == {"ZSTD"}


def test_bulk_load_adds_tasks_when_cells_exceed_sort_size_limit(plain, monkeypatch):
    spark, folder = plain.spark, plain.path("cells")
    cells.write_cells(
        staged.to_cells(make_incompressible_rows(spark, 20_000, partitions=4), 3),
        folder,
        3,
    )
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    monkeypatch.setattr(cells, "_SORTABLE_BYTES", 1024 * 1024)
    store = ObjectStore.create(spark, plain.path("store"))
    loading.bulk_load(folder, store, compact=False)

    output_files = parquet_files(store.path)
    assert len({path.name.split("-")[1] for path in output_files}) >= 4
    assert sum(map(len, output_files.values())) == 20_000
    assert spark.conf.get("spark.sql.files.minPartitionNum") == "1"


def test_staged_files_are_sorted_by_dataset_key(spark, work):
    source_df = spark.range(200).select(
        F.col("id").alias("recordid"),
        (F.col("id") % 7).cast("string").alias("datasetkey"),
        F.lit(SPECIMEN_BASIS).alias("basisofrecord"),
    )
    source_df.write.parquet(work.path("source/occurrences.parquet"))
    config = BackfillConfig(*map(work.path, ("source", "store", "index", "work")))
    Backfill(spark, config).write_pairs(INITIAL_LOAD_STAMP)
    files = [
        table["co"].to_pylist() for table in parquet_files(config.work_folder).values()
    ]
    dataset_keys = [
        [json.loads(text)["content"]["datasetKey"] for text in file] for file in files
    ]
    assert sum(map(len, dataset_keys)) == 200
    assert all(keys == sorted(keys) for keys in dataset_keys)


def test_large_delta_file_is_read_by_all_cores_without_a_shuffle(plain, capsys):
    index = plain.index
    index.put(
        make_incompressible_rows(plain.spark, 100_000, partitions=1).toDF(
            "doc_id", "doc_json"
        )
    )
    result_df = index.transform(
        lambda df: df.select("doc_id", F.spark_partition_id().alias("by"))
    )
    result_df.explain()
    assert "RoundRobinPartitioning" not in capsys.readouterr().out
    assert (
        result_df.select("by").distinct().count()
        >= plain.spark.sparkContext.defaultParallelism
    )

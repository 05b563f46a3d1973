"""Tests for keyed table upserts, deletes and compaction: read results and files written."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from specimill.sources.keyed_table import KeyedTable
from specimill.sources.stores import ObjectStore
from tests.helpers import as_dict, assert_sorted_and_disjoint, parquet_files


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable.define(
        spark, str(tmp_path / "table"), "id bigint, text string", ["id"]
    )
    table.put(rows(spark, range(4), "first"))
    return table


def rows(spark, ids, text):
    return spark.range(ids.start, ids.stop, numPartitions=2).withColumn(
        "text", F.lit(text)
    )


def read_reopened_table(table):
    return as_dict(KeyedTable(table.spark, table.path).read())


def test_last_write_wins_and_only_deltas_are_written(spark, table):
    table.put(rows(spark, range(2, 6), "second"))
    table.remove(spark.range(1, 4))
    table.put(rows(spark, range(3, 4), "third"))
    assert read_reopened_table(table) == {
        0: "first",
        3: "third",
        4: "second",
        5: "second",
    }
    assert as_dict(table.read(only=spark.range(2, 5))) == {3: "third", 4: "second"}
    row_counts = [
        sum(map(len, parquet_files(path).values())) for path in table.folders_in_use()
    ]
    assert row_counts == [4, 4, 3, 1]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.remove(spark.range(4))
    table.compact()
    assert snapshot_df.count() == 4
    assert read_reopened_table(table) == {}


@pytest.mark.parametrize("compact", [False, True])
def test_failed_write_leaves_table_unchanged(spark, table, compact):
    before = read_reopened_table(table)
    text = F.when(F.col("id") == 3, F.raise_error("lost")).otherwise("second")
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.put(rows(spark, range(4), text), compact)
    assert read_reopened_table(table) == before


def test_second_of_two_concurrent_writers_fails(spark, table):
    stale_writer = KeyedTable(spark, table.path)
    table.put(rows(spark, range(1), "winner"))
    with pytest.raises(FileExistsError, match="another job"):
        stale_writer.put(rows(spark, range(1), "loser"))
    assert read_reopened_table(table)[0] == "winner"


def test_deltas_accumulate_until_explicit_compaction(spark, table):
    (base,), expected = table.folders_in_use(), read_reopened_table(table)
    for step in range(10):
        if step % 3:
            table.put(rows(spark, range(step, step + 3), str(step)))
            expected |= dict.fromkeys(range(step, step + 3), str(step))
        else:
            table.remove(spark.range(step, step + 2))
            expected = {
                key: text
                for key, text in expected.items()
                if key not in (step, step + 1)
            }
    assert table.folders_in_use()[0] == base and len(table.folders_in_use()) == 11
    assert (
        read_reopened_table(table)
        == as_dict(table.transform(lambda df: df))
        == expected
    )
    assert table.transform(lambda df: df.where("text = 'first'")).isEmpty()

    table.compact()
    assert len(table.folders_in_use()) == 1 and read_reopened_table(table) == expected


def test_table_is_not_implicitly_created_or_replaced(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ObjectStore(spark, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()
    ObjectStore.create(spark, str(tmp_path / "store"))
    with pytest.raises(FileExistsError):
        ObjectStore.create(spark, str(tmp_path / "store"))
    assert (
        ObjectStore.create(spark, str(tmp_path / "store"), 10, replace=True).modulus
        == 10
    )


def test_compacted_store_is_partitioned_by_region_and_sorted(
    scattered_spark, work, odd
):
    store = ObjectStore(scattered_spark, work.store.path)
    store.compact()
    (base,) = store.folders_in_use()
    assert_sorted_and_disjoint(base)
    for path, contents in parquet_files(base).items():
        regions = {
            sum(split <= key for split in "123")
            for key in contents["row_key"].to_pylist()
        }
        assert [f"region={region}" for region in regions] == [path.parent.name]
    assert as_dict(store.read()) == odd.store

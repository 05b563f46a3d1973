"""Dry runs of the streaming jobs. Each consumes one input table and returns the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.operators import replay
from specimill.operators.parsing import (
    select_object_details,
    with_document_details,
    with_object_details,
)
from specimill.queries.workspace import LATER_LOAD_STAMP, MODULUS, Workspace
from specimill.sources.keyed_table import KeyedTable
from specimill.sources.pairs import read_pairs
from specimill.sources.stores import ObjectStore
from specimill.streaming import documents, requests, specimens
from specimill.streaming.runner import StreamConfig


def _make_stream_config(workspace: Workspace, table: str) -> StreamConfig:
    return StreamConfig(workspace.table_path(table), workspace.path("stream"))


def stream_object_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each incoming specimen version exactly once and return one row per written pair."""
    workspace = Workspace(spark, data_dir)
    config = _make_stream_config(workspace, "occurrences")
    output_path = workspace.path("pairs")
    specimens.stream_pairs(
        spark, config, output_path, workspace.quarantine
    ).awaitTermination()

    object_cols = ["id", "txn_id", "scientific_name", "content_fields"]
    doc_cols = ["objmodified", "document_fields"]
    pairs = with_object_details(read_pairs(spark, output_path), *object_cols, text="co")
    return with_document_details(pairs, *doc_cols, text="es").select(
        *object_cols, *doc_cols
    )


def stream_specimens_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync incoming record versions to a new store and return its final rows."""
    workspace = Workspace(spark, data_dir)
    path = ObjectStore.create(spark, workspace.path("new_store"), MODULUS).path
    specimens.stream_to_store(
        spark, _make_stream_config(workspace, "occurrences"), path
    ).awaitTermination()
    detail_cols = ["id", "modified_on", "txn_id", "scientific_name", "content_fields"]
    return select_object_details(ObjectStore(spark, path), *detail_cols)


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index incoming pairs, skipping stale ones; return each index row with its source pair."""
    workspace = Workspace(spark, data_dir)
    config = _make_stream_config(workspace, "object_pairs")
    index_path = workspace.index.path
    documents.stream_to_index(
        spark, config, index_path, workspace.quarantine
    ).awaitTermination()
    source_pairs = documents.indexed_pairs(spark, config).read()
    final_index = workspace.index.read().join(source_pairs, "doc_id", "left")
    return final_index.select("doc_id", "pair_seq", "doc_json")


def stream_store_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming requests to the store and index; return each written id's state in both."""
    workspace = Workspace(spark, data_dir)
    config = _make_stream_config(workspace, "store_requests")
    store_path = workspace.store.path
    index_path = workspace.index.path
    query = requests.stream_requests(
        spark,
        config,
        store_path,
        index_path,
        workspace.quarantine,
        LATER_LOAD_STAMP.time_ms,
    )
    query.awaitTermination()

    journal = requests.open_write_journal(spark, config).read()
    last_writes = replay.last_writes(journal).withColumnRenamed("object_id", "doc_id")
    stored = with_object_details(workspace.store.read(only=last_writes), "txn_id")
    indexed = with_document_details(
        workspace.index.read(only=last_writes), "indexed_name"
    )
    return (
        last_writes.join(stored.withColumn("in_store", F.lit(True)), "row_key", "left")
        .join(indexed.withColumn("in_index", F.lit(True)), "doc_id", "left")
        .fillna(False, ["in_store", "in_index"])
        .select(
            "doc_id",
            "request_id",
            "writes",
            "in_store",
            "in_index",
            "txn_id",
            "indexed_name",
        )
        .withColumnRenamed("doc_id", "id")
    )


def stream_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, read, write and late-logged requests per hour and salt."""
    workspace = Workspace(spark, data_dir)
    config = _make_stream_config(workspace, "store_requests")
    output_path = workspace.path("rates")
    requests.stream_rates(spark, config, output_path, MODULUS).awaitTermination()
    return KeyedTable(spark, output_path).read().drop("last_batch")

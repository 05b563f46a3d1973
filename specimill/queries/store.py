"""Object store lookups and dry runs that replay logged requests against the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.operators import lookups, replay
from specimill.operators.parsing import with_document_details, with_object_details
from specimill.plans import requests
from specimill.queries.workspace import LATER_LOAD_STAMP, MODULUS, Workspace
from specimill.scratch import materialize
from specimill.sources.stores import ObjectStore

_ANSWER = ["request_id", "object_id", "outcome", "message"]


def _read_requests(workspace: Workspace, *verbs: str) -> DataFrame:
    return workspace.table("store_requests").where(F.col("verb").isin(*verbs))


def list_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored objects, parsed into typed columns."""
    return lookups.list_objects(Workspace(spark, data_dir).scan("object_store"))


def list_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the object id from each row key in the store."""
    return lookups.list_handles(Workspace(spark, data_dir).table("object_store"))


def get_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each logged get request against the current store snapshot."""
    workspace = Workspace(spark, data_dir)
    get_requests = (
        _read_requests(workspace, "get").select("request_id", "object_id").distinct()
    )
    detail_cols = ["object_type", "txn_id", "scientific_name"]
    return lookups.get_many(
        workspace.table("object_store"), get_requests, MODULUS, *detail_cols
    )


def objects_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each id in the logged exists requests is in the current store snapshot."""
    workspace = Workspace(spark, data_dir)
    return lookups.check_ids_exist(
        workspace.table("object_store"), _read_requests(workspace, "exists"), MODULUS
    )


def create_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged creates and return each outcome, with the stored row on success."""
    workspace = Workspace(spark, data_dir)
    outcomes = requests.apply_requests(
        _read_requests(workspace, "create"), workspace.store, workspace.quarantine
    )
    stored = _get_written_rows(outcomes, workspace.store)
    return _join_outcome_details(outcomes, stored, "row_key", "object_json")


def update_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged updates and return outcomes, with stored values for each id's last write."""
    workspace = Workspace(spark, data_dir)
    outcomes = requests.apply_requests(
        _read_requests(workspace, "update"), workspace.store, workspace.quarantine
    )
    detail_cols = ["txn_id", "scientific_name", "content_fields", "payload_count"]
    latest_rows = _get_written_rows(outcomes, workspace.store).withColumn(
        "survives", F.lit(True)
    )
    stored = with_object_details(latest_rows, *detail_cols)
    return _join_outcome_details(outcomes, stored, "survives", *detail_cols).fillna(
        False, "survives"
    )


def delete_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged deletes and return each outcome, with details of any deleted row."""
    workspace = Workspace(spark, data_dir)
    store_before = workspace.store
    outcomes = requests.apply_requests(
        _read_requests(workspace, "delete"), workspace.store, workspace.quarantine
    )
    deleted = with_object_details(_get_written_rows(outcomes, store_before), "txn_id")
    results = _join_outcome_details(outcomes, deleted, "row_key", "txn_id")
    return results.withColumnRenamed("txn_id", "removed_txn_id")


def _get_written_rows(outcomes: DataFrame, store: ObjectStore) -> DataFrame:
    """Return the ``store`` row for each written key, with the ``request_id`` of its last write."""
    last_writes = replay.last_writes(outcomes).select("row_key", "request_id")
    return store.read(only=last_writes).join(last_writes, "row_key")


def _join_outcome_details(outcomes: DataFrame, df: DataFrame, *cols: str) -> DataFrame:
    return outcomes.select(*_ANSWER).join(
        df.select("request_id", *cols), "request_id", "left"
    )


def upsert_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all logged creates and updates; return one row per id with any version it replaced."""
    workspace = Workspace(spark, data_dir)
    rows_before = workspace.store.read()
    upserts = requests.upsert(workspace.table("store_requests"), workspace.store).drop(
        "object_json"
    )
    previous = with_object_details(
        lookups.filter_by_row_keys(rows_before, upserts), "txn_id"
    ).select(
        "row_key",
        F.lit("replaced").alias("outcome"),
        F.col("txn_id").alias("previous_txn_id"),
    )
    outcomes = upserts.join(previous, "row_key", "left").fillna("inserted", "outcome")
    return outcomes.join(workspace.store.read(only=upserts), "row_key").select(
        "object_id",
        "request_id",
        "puts",
        "outcome",
        "previous_txn_id",
        "row_key",
        "object_json",
    )


def create_and_index_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and index the logged creates; return the store and index values for each new id."""
    workspace = Workspace(spark, data_dir)
    existing_docs = workspace.index.read().select(
        "doc_id", F.lit(True).alias("replaced_document")
    )
    creates = _read_requests(workspace, "create")
    actions_dir = workspace.path("actions")
    outcomes = requests.apply_and_index(
        creates,
        workspace.store,
        workspace.index,
        workspace.quarantine,
        LATER_LOAD_STAMP.time_ms,
        bulk_folder=actions_dir,
    )
    created = outcomes.where(F.col("outcome") == "created").select(
        F.col("object_id").alias("doc_id"), "request_id", "row_key"
    )

    detail_cols = ["document_fields", "indexed_name", "objmodified"]
    return (
        with_document_details(
            workspace.index.read(only=created).join(created, "doc_id"), *detail_cols
        )
        .join(existing_docs, "doc_id", "left")
        .join(workspace.store.read(only=created), "row_key")
        .select(*created.columns, "object_json", *detail_cols, "replaced_document")
        .fillna(False, "replaced_document")
        .withColumnRenamed("doc_id", "id")
    )


def apply_store_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log and return each final store row with the request that last wrote it."""
    workspace = Workspace(spark, data_dir)
    outcomes = requests.apply_requests(
        workspace.table("store_requests"),
        workspace.store,
        workspace.quarantine,
        compact=True,
    )
    detail_cols = ["txn_id", "scientific_name", "payload_count"]
    return (
        with_object_details(workspace.store.read(), *detail_cols)
        .join(replay.last_writes(outcomes), "row_key", "left")
        .select("row_key", "request_id", "object_json", *detail_cols)
    )


def store_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome each logged request would have if the log were replayed in order."""
    workspace = Workspace(spark, data_dir)
    outcomes = replay.serve(
        workspace.table("store_requests"), workspace.table("object_store"), MODULUS
    )
    return outcomes.select(
        "request_id", "verb", "object_id", "outcome", "message", "seen_request_id"
    )


def object_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the version history of each written id; the store keeps only one version."""
    workspace = Workspace(spark, data_dir)
    writes = _read_requests(workspace, *replay.WRITE_VERBS)
    store = workspace.table("object_store")
    return replay.version_history(
        materialize(replay.serve(writes, store, MODULUS)), writes, store
    )

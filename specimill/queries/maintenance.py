"""Store and index audits, and sandboxed runs of the maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.functions import keys
from specimill.functions.columns import first_match
from specimill.model import IMPORT_PREFIX, MAX_NAME_LENGTH, SPECIMEN_PREFIX
from specimill.operators import indexing, lookups, repairs, validation
from specimill.operators.parsing import (
    select_document_details,
    select_object_details,
    with_document_details,
)
from specimill.plans import maintenance
from specimill.queries.workspace import LATER_LOAD_STAMP, MODULUS, Workspace
from specimill.sources.stores import SearchIndex


def audit_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store rows that are unreadable or unreachable by key lookup, with the reason."""
    return repairs.audit_keys(Workspace(spark, data_dir).scan("object_store"), MODULUS)


def repair_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move each id's latest copy to its correct key. Returns the store rows with source keys."""
    workspace = Workspace(spark, data_dir)
    latest_copies = maintenance.repair_keys(workspace.store, workspace.quarantine)
    repaired = workspace.store.read().join(latest_copies, "row_key", "left")
    return repaired.select("row_key", "source_key", "copies", "object_json")


def resalt_store(spark: SparkSession, data_dir: str, modulus: int = 100) -> DataFrame:
    """Copy valid objects to a new store with ``modulus`` salt buckets and return its rows."""
    workspace = Workspace(spark, data_dir)
    key = F.col("row_key")
    new_store = maintenance.resalt(
        workspace.store, workspace.path("resalted"), modulus, workspace.quarantine
    )
    return new_store.read().select(
        keys.id_from_key(key).alias("id"),
        keys.salt_from_key(key).alias("salt"),
        key,
        "object_json",
    )


def migrate_id_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "specimens"
) -> DataFrame:
    """Migrate loaded and imported ids to ``prefix``. Returns each one's outcome and final key."""
    workspace = Workspace(spark, data_dir)
    mapping = maintenance.migrate_prefix(
        workspace.store,
        [SPECIMEN_PREFIX, IMPORT_PREFIX],
        prefix,
        workspace.path("id_mapping"),
    )
    final_key = F.when(F.col("outcome") == "moved", F.col("new_key")).otherwise(
        F.col("old_key")
    )
    stored = select_object_details(workspace.store, "id", "content_id", "txn_id")
    return (
        stored.withColumnRenamed("id", "stored_id")
        .join(mapping.withColumn("row_key", final_key), "row_key")
        .select(
            "old_id",
            "new_id",
            "outcome",
            "row_key",
            "stored_id",
            "content_id",
            "txn_id",
        )
    )


def rewrite_links_after_migration(
    spark: SparkSession, data_dir: str, prefix: str = "specimens"
) -> DataFrame:
    """Migrate ids, links and documents, and return each link's state in the store and index."""
    workspace = Workspace(spark, data_dir)
    old_prefixes = [SPECIMEN_PREFIX, IMPORT_PREFIX]
    mapping, links = maintenance.migrate_with_links(
        workspace.store,
        workspace.index,
        old_prefixes,
        prefix,
        workspace.path("id_mapping"),
        LATER_LOAD_STAMP.time_ms,
    )
    moved_ids = mapping.where(F.col("outcome") == "moved").select("old_id", "new_key")
    stored_targets = lookups.get_existing_ids(workspace.store, MODULUS).selectExpr(
        "id AS target", "true AS present"
    )
    indexed_targets = workspace.index.read().selectExpr(
        "doc_id AS target", "true AS target_indexed"
    )
    outcome = first_match(
        (F.isnotnull("new_target"), "rewritten"),
        (F.col("present"), "kept"),
        otherwise="dangling",
    )
    return (
        links.join(moved_ids, "old_id", "left")
        .withColumn("row_key", F.coalesce("new_key", "old_key"))
        .join(select_object_details(workspace.store, "id", "target"), "row_key")
        .join(
            select_document_details(workspace.index, "indexed_target"),
            F.expr("id = doc_id"),
            "left",
        )
        .join(stored_targets, "target", "left")
        .join(indexed_targets, "target", "left")
        .withColumns(
            {"outcome": outcome, "target_indexed": F.isnotnull("target_indexed")}
        )
        .select(
            "old_id old_target id target outcome indexed_target target_indexed".split()
        )
    )


def withdraw_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete datasets no longer in the source. Returns one row per deleted store or index row."""
    workspace = Workspace(spark, data_dir)
    return maintenance.withdraw_datasets(
        workspace.table("occurrences"), workspace.store, workspace.index
    )


def reconcile_store_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the store with the index and return the sync status of each id."""
    workspace = Workspace(spark, data_dir)
    reconciliation = indexing.reconcile(
        workspace.scan("object_store"), workspace.scan("search_index"), MODULUS
    )
    return reconciliation.select(
        "id", "stored_modified_on", "indexed_modified_on", "status"
    )


def repair_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the index with the store and return each id's outcome and indexed details."""
    workspace = Workspace(spark, data_dir)
    outcomes = maintenance.repair_index(
        workspace.store, workspace.index, LATER_LOAD_STAMP.time_ms
    )
    indexed = select_document_details(
        workspace.index, "dtindexed", "objmodified", "indexed_name"
    )
    return outcomes.join(indexed, "doc_id", "left")


def reindex_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index using only the store and return one row per document."""
    workspace = Workspace(spark, data_dir)
    index = SearchIndex.create(spark, workspace.path("new_index"))
    maintenance.reindex(
        workspace.store, index, workspace.quarantine, LATER_LOAD_STAMP.time_ms
    )
    size_cols = ["document_fields", "document_chars", "catch_all_values"]
    return with_document_details(index.read(), *size_cols, "sort_name", "objmodified")


def validate_stored_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required-field, data type and length violations in stored objects."""
    workspace = Workspace(spark, data_dir)
    return validation.find_flat_violations(
        workspace.scan("object_store"), workspace.table("type_schemas")
    )


def validate_full_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored object's violations of its type's full JSON schema, at any depth."""
    workspace = Workspace(spark, data_dir)
    return validation.find_schema_violations(
        workspace.scan("object_store"), workspace.table("type_schemas")
    )


def find_dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annotations, loans and other objects whose link target is not in the store."""
    return validation.dangling_links(
        Workspace(spark, data_dir).scan("object_store"), MODULUS
    )


def schema_change_impact(
    spark: SparkSession, data_dir: str, new_limit: int = 128
) -> DataFrame:
    """Count the stored objects per dataset that a lower name length limit would invalidate."""
    store = Workspace(spark, data_dir).scan("object_store")
    return validation.compute_name_limit_impact(
        store, MODULUS, MAX_NAME_LENGTH, new_limit
    )

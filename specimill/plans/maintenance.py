"""Jobs that rebuild, repair or migrate the object store and the search index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill import files
from specimill.functions import keys
from specimill.operators import indexing, repairs
from specimill.operators.changes import build_changes
from specimill.scratch import materialize
from specimill.sources.quarantine import Quarantine
from specimill.sources.stores import ObjectStore, SearchIndex
from specimill.sources.tables import repartition_small_input


def reindex(
    store: ObjectStore,
    index: SearchIndex,
    quarantine: Quarantine,
    indexed_at: int,
    nested: bool = False,
) -> None:
    """Overwrite the index with a new document for each valid object in the store.

    ``nested`` converts a flat index to a nested one. A nested index stays nested.
    """
    quarantine.set_aside("store_rows", repairs.get_invalid_rows(store, store.modulus))
    if nested:
        index.set_properties(nested=True)
    documents = indexing.build_store_documents(
        store, store.modulus, indexed_at, index.nested
    )
    index.rewrite(documents, sort=False)


def repair_index(store: ObjectStore, index: SearchIndex, indexed_at: int) -> DataFrame:
    """Rebuild missing or stale documents, delete orphans, and return the outcome for each id."""
    plan = materialize(
        indexing.plan_index_repair(store, index, store.modulus, index.nested)
    )
    to_rebuild = plan.where(F.col("outcome").isin("added", "rebuilt"))
    objects = repartition_small_input(store.read(only=to_rebuild))
    rebuilt = indexing.with_search_document(objects, indexed_at, index.nested)
    orphans = plan.where(F.col("outcome") == "removed").select("doc_id")
    index.merge(build_changes(rebuilt, orphans))
    return plan.select("doc_id", "outcome")


def resalt(
    store: ObjectStore, output_path: str, modulus: int, quarantine: Quarantine
) -> ObjectStore:
    """Copy valid objects to a new store at ``output_path`` with ``modulus`` salt buckets."""
    keys.check_modulus(modulus)
    files.require_absent(store.spark, output_path)
    rows = materialize(repairs.resalted(store, store.modulus, modulus))
    quarantine.set_aside(
        "store_rows", rows.where(F.isnotnull("reason")).drop("new_key")
    )
    new_store = ObjectStore.create(store.spark, output_path, modulus)
    new_store.rewrite(
        rows.where(F.isnull("reason")).withColumn("row_key", F.col("new_key"))
    )
    return new_store


def repair_keys(store: ObjectStore, quarantine: Quarantine) -> DataFrame:
    """Keep the latest copy of each id under its correct row key and quarantine all other rows.

    Only moves and deletes are written. Returns the retained rows with their source keys.
    """
    latest_copies = materialize(repairs.get_latest_copies(store, store.modulus))
    quarantine.set_aside(
        "store_rows", repairs.get_discarded_copies(store.read(), latest_copies)
    )
    store.merge(repairs.build_key_repair_changes(store.read(), latest_copies))
    return latest_copies


def migrate_prefix(
    store: ObjectStore,
    old_prefixes: Sequence[str],
    new_prefix: str,
    mapping_folder: str,
) -> DataFrame:
    """Migrate object ids to ``new_prefix``. Writes and returns the old-to-new id mapping."""
    mapping = _write_mapping(store, old_prefixes, new_prefix, mapping_folder)
    store.merge(
        repairs.build_migration_changes(
            repartition_small_input(store.read()), mapping, links=None
        )
    )
    return mapping


def migrate_with_links(
    store: ObjectStore,
    index: SearchIndex,
    old_prefixes: Sequence[str],
    new_prefix: str,
    mapping_folder: str,
    indexed_at: int,
) -> tuple[DataFrame, DataFrame]:
    """Migrate ids like ``migrate_prefix``, and also update link targets and the index.

    Returns the id mapping and the result of ``repairs.plan_link_updates``. Id and link updates
    are applied to the store in a single merge to avoid dangling links. The store is updated last
    so that a retry computes the same changes.
    """
    mapping = _write_mapping(store, old_prefixes, new_prefix, mapping_folder)
    links = materialize(repairs.plan_link_updates(store, store.modulus, mapping))
    changes = materialize(
        repairs.build_migration_changes(
            repartition_small_input(store.read()), mapping, links
        )
    )
    index.merge(indexing.index_changes(changes, indexed_at, index.nested))
    store.merge(changes)
    return mapping, links


def _write_mapping(
    store: ObjectStore, old_prefixes: Sequence[str], new_prefix: str, folder: str
) -> DataFrame:
    plan = repairs.plan_migration(store, store.modulus, old_prefixes, new_prefix)
    plan.write.mode("errorifexists").parquet(folder)
    return store.spark.read.schema(plan.schema).parquet(folder)


def withdraw_datasets(
    occurrences: DataFrame, store: ObjectStore, index: SearchIndex
) -> DataFrame:
    """Delete and return the store and index entries of datasets no longer in the source."""
    entries = materialize(repairs.find_withdrawn_entries(occurrences, store, index))
    for target, table in (("store", store), ("index", index)):
        table.remove(
            entries.where(F.col("target") == target)
            .select("entry_key")
            .toDF(*table.keys)
        )
    return entries

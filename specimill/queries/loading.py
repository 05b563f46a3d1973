"""Sandboxed runs of the bulk load, both per stage and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill import commands
from specimill.functions import keys
from specimill.functions.columns import first_match
from specimill.operators import comparison, specimens, staged
from specimill.operators.parsing import (
    select_document_details,
    select_object_details,
    with_document_details,
    with_object_details,
)
from specimill.plans import backfill, loading
from specimill.queries.workspace import (
    LATER_LOAD_STAMP,
    INITIAL_LOAD_STAMP,
    MODULUS,
    Workspace,
)
from specimill.sources.bulk_actions import read_bulk_actions
from specimill.sources.cells import CELL_COLUMNS, read_cells
from specimill.sources.pairs import read_pairs
from specimill.sources.stores import ObjectStore, SearchIndex


def generate_object_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each specimen row as an object and its search document. Returns the written pairs."""
    workspace = Workspace(spark, data_dir)
    commands.generate_pairs(
        spark,
        source_database=workspace.database,
        target_folder=workspace.path("pairs"),
        time_ms=INITIAL_LOAD_STAMP.time_ms,
        txn_id=INITIAL_LOAD_STAMP.txn_id,
    )
    object_cols = ["scientific_name", "event_date", "txn_id", "content_fields"]
    document_cols = ["document_fields", "document_chars"]
    pairs = with_object_details(
        read_pairs(spark, workspace.path("pairs")), "id", *object_cols, text="co"
    )
    return with_document_details(pairs, *document_cols, text="es").select(
        "id", "co", "es", *object_cols, *document_cols
    )


def quarantine_invalid_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the specimen rows that pass key and name validation. Returns every row's outcome."""
    workspace = Workspace(spark, data_dir)
    occurrences = workspace.table("occurrences")
    loading.generate_pairs(
        occurrences,
        workspace.path("pairs"),
        workspace.quarantine,
        INITIAL_LOAD_STAMP,
        validate=True,
    )
    validated = specimens.validate_specimens(occurrences)
    return validated.select(
        "recordid", "lastinterpreted", "datasetkey", "name_length", "outcome"
    )


def sample_trial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a 5% sample of each dataset's current specimens and return the sampled specimens."""
    workspace = Workspace(spark, data_dir)
    return loading.generate_trial_pairs(
        workspace.table("occurrences"), workspace.path("pairs"), INITIAL_LOAD_STAMP
    )


def check_pair_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged object matches its document on id, timestamps and content."""
    return staged.check_consistency(Workspace(spark, data_dir).pairs())


def index_pair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the staged documents and return every index row with its load outcome."""
    workspace = Workspace(spark, data_dir)
    pairs_path = workspace.table_path("object_pairs")
    before = workspace.index.read()
    written = commands.index_pairs(
        spark, source_folder=pairs_path, index=workspace.index.path
    )
    return _with_load_outcome(workspace.index.read(), before, written, "doc_id")


def send_documents_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate sending staged documents using recorded responses. Returns each pair's outcome."""
    workspace = Workspace(spark, data_dir)
    outcomes = commands.deliver_pairs(
        spark,
        source_folder=workspace.table_path("object_pairs"),
        nodes=["search.invalid"],
        index_name="specimens",
        index=workspace.index.path,
        output_folder=workspace.path("delivery"),
        replies_database=workspace.database,
    )
    return (
        workspace.table("object_pairs")
        .select("pair_seq")
        .join(
            outcomes.join(workspace.index.read(), "doc_id", "left"), "pair_seq", "left"
        )
        .fillna({"tries": 0, "outcome": "unreadable"})
        .withColumnRenamed("doc_json", "indexed_json")
    )


def bulk_action_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged documents as bulk action files and return one row per action."""
    workspace = Workspace(spark, data_dir)
    pairs_path = workspace.table_path("object_pairs")
    actions_path = workspace.path("actions")
    commands.write_bulk_actions(
        spark, source_folder=pairs_path, output_folder=actions_path
    )
    return read_bulk_actions(spark, actions_path)


def generate_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged objects as salted, sorted cell files and return one row per cell."""
    workspace = Workspace(spark, data_dir)
    pairs_path = workspace.table_path("object_pairs")
    cells_path = workspace.path("cells")
    commands.generate_cells(
        spark, source_folder=pairs_path, regions=MODULUS, output_folder=cells_path
    )
    return read_cells(spark, cells_path).cells.select("salt", *CELL_COLUMNS)


def preview_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what loading each staged id would overwrite, including any user edits."""
    workspace = Workspace(spark, data_dir)
    return comparison.load_effects(
        workspace.pairs(), workspace.scan("object_store"), MODULUS
    )


def bulk_load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load staged objects via cell files and return every store row with its load outcome."""
    workspace = Workspace(spark, data_dir)
    cells_path = workspace.path("cells")
    before = workspace.store.read()
    loading.generate_cells(
        workspace.pairs(), MODULUS, cells_path, workspace.quarantine, one_per_key=True
    )
    written = commands.bulk_load(
        spark, cell_folder=cells_path, store=workspace.store.path
    )
    return _with_load_outcome(workspace.store.read(), before, written, "row_key")


def _with_load_outcome(
    after: DataFrame, before: DataFrame, written: DataFrame, key: str
) -> DataFrame:
    existing_keys = before.select(key, F.lit(True).alias("existed"))
    outcome = first_match((F.isnull("existed"), "added"), otherwise="replaced")
    write_outcomes = (
        written.select(key)
        .join(existing_keys, key, "left")
        .select(key, outcome.alias("outcome"))
    )
    return after.join(write_outcomes, key, "left").fillna("kept", "outcome")


def backfill_store_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all current specimens into a new store and index. Returns the two joined on id."""
    workspace = Workspace(spark, data_dir)
    config = workspace.config(
        source_database=workspace.database,
        store=workspace.path("new_store"),
        index=workspace.path("new_index"),
        work_folder=workspace.path("work"),
        salt_modulus=MODULUS,
        recreate=True,
    )
    commands.run_backfill(
        spark,
        config=config,
        time_ms=INITIAL_LOAD_STAMP.time_ms,
        txn_id=INITIAL_LOAD_STAMP.txn_id,
    )

    object_cols = ["scientific_name", "modified_on", "txn_id", "content_fields"]
    document_cols = ["indexed_name", "indexed_modified_on", "document_fields"]
    stored = _select_store_details(
        ObjectStore(spark, workspace.path("new_store")), *object_cols
    )
    indexed = _select_index_details(
        SearchIndex(spark, workspace.path("new_index")), *document_cols
    )
    return stored.join(indexed, "id", "full")


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill after the first salt bucket and resume it in a later run.

    Returns one row per loaded id. Both store and index rows keep the first run's timestamp.
    """
    workspace = Workspace(spark, data_dir)
    config = backfill.BackfillConfig(
        workspace.database,
        workspace.store.path,
        workspace.index.path,
        workspace.path("work"),
    )
    interrupted_run = backfill.Backfill(spark, config)
    interrupted_run.write_pairs(INITIAL_LOAD_STAMP)
    interrupted_run.load_store(salts=[0])

    resumed_run = backfill.Backfill(spark, config)
    resumed_run.run(LATER_LOAD_STAMP)

    loaded_keys = resumed_run.pairs().select(
        "id", keys.row_key(F.col("id"), MODULUS).alias("row_key")
    )
    stored = _select_store_details(
        workspace.store, "modified_on", "txn_id", "scientific_name"
    )
    indexed = _select_index_details(
        workspace.index, "indexed_modified_on", "indexed_name"
    )
    return loaded_keys.join(stored, ["id", "row_key"], "left").join(
        indexed, "id", "left"
    )


def _select_store_details(store: ObjectStore, *detail_cols: str) -> DataFrame:
    parsed = select_object_details(store, "id", *detail_cols)
    return parsed.select("id", "row_key", *detail_cols).withColumnsRenamed(
        {"scientific_name": "stored_name", "modified_on": "stored_modified_on"}
    )


def _select_index_details(index: SearchIndex, *detail_cols: str) -> DataFrame:
    parsed = select_document_details(index, *detail_cols)
    return parsed.select(F.col("doc_id").alias("id"), *detail_cols)


def incremental_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge source changes into the store and return each id's outcome and stored details."""
    workspace = Workspace(spark, data_dir)
    outcomes = backfill.incremental_backfill(
        workspace.table("occurrences"),
        workspace.store,
        workspace.path("for_index"),
        INITIAL_LOAD_STAMP,
    )
    detail_cols = [
        "created_on",
        "modified_on",
        "txn_id",
        "scientific_name",
        "content_fields",
    ]
    return (
        outcomes.withColumn("row_key", keys.row_key(F.col("id"), MODULUS))
        .join(select_object_details(workspace.store, *detail_cols), "row_key", "left")
        .select("id", "outcome", *detail_cols)
    )


def index_backfill_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental backfill, apply its changes to the index, and return all index rows."""
    workspace = Workspace(spark, data_dir)
    increment_path = workspace.path("for_index")
    backfill.incremental_backfill(
        workspace.table("occurrences"),
        workspace.store,
        increment_path,
        INITIAL_LOAD_STAMP,
    )
    backfill.index_increment(increment_path, workspace.index)
    return select_document_details(
        workspace.index, "indexed_modified_on", "indexed_name"
    )


def content_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between stored specimens and their current source records."""
    workspace = Workspace(spark, data_dir)
    return comparison.field_changes(
        workspace.table("occurrences"), workspace.scan("object_store"), MODULUS
    )


def dataset_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the specimens per dataset that can be fetched from the store and found in the index."""
    workspace = Workspace(spark, data_dir)
    return comparison.load_coverage(
        workspace.table("occurrences"),
        workspace.table("object_store"),
        workspace.table("search_index"),
        MODULUS,
    )

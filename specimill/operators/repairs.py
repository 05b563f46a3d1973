"""Plan store repairs: row key fixes, re-salting, id migrations and withdrawn dataset cleanup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimill.functions import documents, json_text, keys, objects
from specimill.functions.columns import first_match
from specimill.model import DATASET_FIELD, LINK_FIELD
from specimill.operators import lookups
from specimill.operators.changes import RowSource, build_changes
from specimill.operators.parsing import (
    content_field,
    with_column_no_pushdown,
    with_parsed_document,
    with_parsed_object,
)
from specimill.scratch import materialize


def with_invalid_reason(store: DataFrame, modulus: int) -> DataFrame:
    """Apply ``lookups.with_row_validity`` and add ``problem``: why a row is invalid, or null."""
    row_key = F.col("row_key")
    object_id = F.col("object.id")
    reason = first_match(
        (F.isnull("object_json"), "no_object"),
        (F.isnull("object"), "unreadable"),
        (~row_key.rlike(r"\A[0-9]+:"), "malformed_key"),
        (keys.id_from_key(row_key) != object_id, "id_differs"),
        (
            keys.salt_from_key(row_key) == keys.salt_from_key(F.col("proper_key")),
            "wrong_padding",
        ),
        otherwise="wrong_salt",
    )
    validated_df = lookups.with_row_validity(store, modulus)
    return validated_df.withColumn("problem", F.when(~F.col("sound"), reason))


def get_invalid_rows(store: RowSource, modulus: int) -> DataFrame:
    """Return ``row_key``, ``object_json`` and the failure ``reason`` for each invalid row."""

    def filter_invalid(df: DataFrame) -> DataFrame:
        invalid_df = with_invalid_reason(df, modulus).where(~F.col("sound"))
        return invalid_df.select(
            "row_key", "object_json", F.col("problem").alias("reason")
        )

    return store.transform(filter_invalid)


def audit_keys(store: RowSource, modulus: int) -> DataFrame:
    """Report each invalid row's ``problem`` and whether a valid copy exists (``has_sound_copy``)."""
    audit_columns = ["row_key", "problem", "proper_key"]
    audit_df = materialize(
        store.transform(
            lambda df: with_invalid_reason(df, modulus).select(*audit_columns)
        )
    )
    valid_keys_df = audit_df.where(F.isnull("problem")).select(
        F.col("row_key").alias("sound_key")
    )
    misplaced_df = audit_df.dropna(subset=["problem", "proper_key"])
    return (
        misplaced_df.join(
            valid_keys_df, F.col("proper_key") == F.col("sound_key"), "left"
        )
        .select(*audit_df.columns, F.isnotnull("sound_key").alias("has_sound_copy"))
        .unionByName(audit_df.where(F.isnull("proper_key")), allowMissingColumns=True)
    )


def get_latest_copies(store: RowSource, modulus: int) -> DataFrame:
    """Deduplicate the store's parseable objects by id, choosing the most recently modified copy.

    Each result row has the expected ``row_key``, the chosen copy's ``source_key`` and the number
    of ``copies``. Ties go to the row that is already valid, then to the smallest key.
    """
    modified_on = F.col("object.metadata.modifiedOn")
    sort_key = F.struct(
        modified_on.isNull(), F.bitwise_not(modified_on), ~F.col("sound"), "row_key"
    )

    def select_candidates(df: DataFrame) -> DataFrame:
        parseable_df = lookups.with_row_validity(df, modulus, "metadata").where(
            F.isnotnull("object")
        )
        return parseable_df.select(
            "row_key", "proper_key", sort_key.alias("preference")
        )

    return (
        store.transform(select_candidates)
        .groupBy("proper_key")
        .agg(
            F.min("preference")["row_key"].alias("source_key"),
            F.count("*").alias("copies"),
        )
        .withColumnRenamed("proper_key", "row_key")
    )


def get_discarded_copies(store: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the rows not selected by ``get_latest_copies``, with the ``reason`` for each."""
    reason = first_match(
        (F.isnull("object_json"), "no_object"),
        (objects.object_id(F.col("object_json")).isNull(), "unreadable"),
        otherwise="losing_copy",
    )
    source_keys_df = latest_df.select(F.col("source_key").alias("row_key"))
    return store.join(source_keys_df, "row_key", "left_anti").withColumn(
        "reason", reason
    )


def build_key_repair_changes(store: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Build changes that move ``get_latest_copies`` rows to their expected keys and delete the rest."""
    upserts_df = (
        store.withColumnRenamed("row_key", "source_key")
        .join(latest_df.where("row_key != source_key"), "source_key")
        .select("row_key", "object_json")
    )
    return build_changes(
        upserts_df, store.select("row_key").join(latest_df, "row_key", "left_anti")
    )


def resalted(store: RowSource, modulus: int, new_modulus: int) -> DataFrame:
    """Return each row with its ``new_key`` under ``new_modulus`` and, if invalid, the ``reason``."""
    new_key = keys.row_key(F.col("object.id"), new_modulus).alias("new_key")
    columns = ["row_key", "object_json", F.col("problem").alias("reason"), new_key]
    return store.transform(lambda df: with_invalid_reason(df, modulus).select(*columns))


def plan_migration(
    store: RowSource, modulus: int, old_prefixes: Sequence[str], new_prefix: str
) -> DataFrame:
    """Return the old and new id and key of each valid object under an old prefix.

    The ``outcome`` is ``conflict`` if the new id already exists or a smaller old id also maps to
    it, and ``moved`` otherwise.
    """
    object_id = F.col("id")
    id_suffixes = [
        F.when(
            object_id.startswith(f"{prefix}/"),
            F.substr(object_id, F.lit(len(prefix) + 2)),
        )
        for prefix in old_prefixes
    ]
    candidates_df = (
        lookups.get_valid_object_details(store, modulus)
        .select(
            object_id.alias("old_id"),
            F.col("row_key").alias("old_key"),
            keys.build_object_id(new_prefix, F.coalesce(*id_suffixes)).alias("new_id"),
        )
        .where(F.isnotnull("new_id"))
    )
    existing_ids_df = (
        lookups.get_existing_ids(store, modulus)
        .toDF("new_id")
        .withColumn("taken", F.lit(True))
    )
    # A new id has at most one candidate per old prefix, so the window partitions are tiny.
    min_old_id = F.min("old_id").over(Window.partitionBy("new_id"))
    can_move = F.isnull("taken") & (F.col("old_id") == min_old_id)
    return candidates_df.join(existing_ids_df, "new_id", "left").select(
        *candidates_df.columns,
        keys.row_key(F.col("new_id"), modulus).alias("new_key"),
        F.when(can_move, "moved").otherwise("conflict").alias("outcome"),
    )


def plan_link_updates(store: RowSource, modulus: int, plan_df: DataFrame) -> DataFrame:
    """Return ``old_id``, ``old_key`` and ``old_target`` for each valid object linking to another.

    ``new_target`` is the target's new id from ``plan_migration``, or null if it is not migrated.
    """
    target = json_text.variant_string(F.col("object.content")[LINK_FIELD])
    links = lookups.get_valid_object_details(
        store, modulus, "content", old_target=target
    )
    id_mapping_df = _moves(plan_df).selectExpr(
        "old_id AS old_target", "new_id AS new_target"
    )
    return (
        links.where(F.isnotnull("old_target"))
        .join(id_mapping_df, "old_target", "left")
        .selectExpr("id AS old_id", "row_key AS old_key", "old_target", "new_target")
    )


def build_migration_changes(
    store: DataFrame, plan_df: DataFrame, links: DataFrame | None
) -> DataFrame:
    """Build the changes that apply ``plan_migration`` and, optionally, ``plan_link_updates``."""
    updates_df, field_updates = _moves(plan_df), {}
    if links is not None:
        updates_df = updates_df.join(
            links.where(F.isnotnull("new_target")), ["old_id", "old_key"], "full"
        )
        field_updates[LINK_FIELD] = F.col("new_target")
    new_id = F.coalesce("new_id", "old_id")
    updated_json = objects.change_id(
        F.col("object_json"), F.col("old_id"), new_id, **field_updates
    )
    upserts_df = store.join(updates_df, F.col("row_key") == F.col("old_key")).select(
        F.coalesce("new_key", "old_key").alias("row_key"),
        updated_json.alias("object_json"),
    )
    return build_changes(upserts_df, _moves(plan_df).selectExpr("old_key AS row_key"))


def _moves(plan_df: DataFrame) -> DataFrame:
    return plan_df.where(F.col("outcome") == "moved")


def find_withdrawn_entries(
    occurrences_df: DataFrame, store: RowSource, index: RowSource
) -> DataFrame:
    """Find store and index rows whose dataset is no longer in the source.

    The result has the columns ``target``, ``entry_key`` and ``dataset_key``.
    """
    pointer = documents.POINTER_PREFIX + DATASET_FIELD

    def select_store_dataset_keys(df: DataFrame) -> DataFrame:
        parsed_df = with_parsed_object(df, "object_json", "content")
        dataset_key = content_field(DATASET_FIELD)
        return with_column_no_pushdown(parsed_df, "dataset_key", dataset_key).select(
            "row_key", "dataset_key"
        )

    def select_index_dataset_keys(df: DataFrame) -> DataFrame:
        parsed_df = with_parsed_document(df, "doc_json", [pointer])
        dataset_key = documents.get_field_value(F.col("document"), pointer)
        return with_column_no_pushdown(parsed_df, "dataset_key", dataset_key).select(
            "doc_id", "dataset_key"
        )

    entries_df = (
        store.transform(select_store_dataset_keys)
        .select(F.lit("store"), "*")
        .union(index.transform(select_index_dataset_keys).select(F.lit("index"), "*"))
        .toDF("target", "entry_key", "dataset_key")
    )
    active_datasets_df = materialize(
        occurrences_df.select(F.col("datasetkey").alias("dataset_key")).distinct()
    )
    return (
        entries_df.dropna()
        .join(active_datasets_df, "dataset_key", "left_anti")
        .select(*entries_df.columns)
    )

"""Compare the store with incoming data, either source records or staged pairs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions import keys, objects
from specimill.functions.columns import first_match
from specimill.model import LoadStamp
from specimill.operators import lookups, pairing, specimens, staged
from specimill.operators.changes import RowSource
from specimill.operators.parsing import with_parsed_object


def _object_content_digest(json_col: str) -> Column:
    return objects.content_digest(objects.field_texts(F.col(json_col)))


def source_changes(
    occurrences: DataFrame, store: RowSource, modulus: int, stamp: LoadStamp
) -> DataFrame:
    """Diff the source against the store, returning an ``outcome`` per loaded or loadable ``id``.

    Outcomes are created, updated, deleted and unchanged. Created and updated ids include their
    typed object. Updates preserve the stored object's ``createdOn`` and ``createdBy``.
    """
    source = specimens.build_specimen_objects(
        specimens.current_specimens(occurrences, "id"), stamp
    )
    # Other ids under the same prefix were created manually and are excluded from the diff.
    generated_id_pattern = (
        rf"\A{re.escape(specimens.get_id_prefix(occurrences.sparkSession))}/-?[0-9]+\z"
    )
    is_loaded = keys.id_from_key(F.col("row_key")).rlike(generated_id_pattern)
    detail_cols = {
        "stored": F.col("object.metadata"),
        "digest": _object_content_digest("object_json"),
    }
    stored = store.transform(
        lambda df: lookups.get_valid_object_details(
            df.where(is_loaded), modulus, "metadata", **detail_cols
        )
    )
    outcome = first_match(
        (F.isnull("digest"), "created"),
        (F.isnull("content"), "deleted"),
        (
            F.col("digest") == objects.content_digest(pairing.content_map(source)),
            "unchanged",
        ),
        otherwise="updated",
    )
    metadata = F.col("metadata")
    for field in ("createdOn", "createdBy"):
        metadata = metadata.withField(
            field, F.coalesce(f"stored.{field}", f"metadata.{field}")
        )
    return (
        source.join(stored, "id", "full")
        .withColumn("outcome", outcome)
        .select(
            "id",
            "outcome",
            "type",
            F.when(F.col("outcome") != "unchanged", F.col("content")).alias("content"),
            metadata.alias("metadata"),
        )
    )


def field_changes(occurrences: DataFrame, store: DataFrame, modulus: int) -> DataFrame:
    """Return content fields whose text differs between a stored specimen and its current record."""
    current = specimens.with_content(specimens.current_specimens(occurrences, "id"))
    stored = lookups.get_valid_objects(store, modulus).select("id", "object_json")
    zipped_fields = F.map_zip_with(
        objects.field_texts(F.col("object_json")),
        pairing.content_map(current),
        lambda _, old, new: F.struct(
            old.alias("stored_text"), new.alias("source_text")
        ),
    )
    change_type = first_match(
        (F.isnull("stored_text"), "added"),
        (F.isnull("source_text"), "removed"),
        (F.col("stored_text") != F.col("source_text"), "changed"),
    )
    return (
        current.join(stored, "id")
        .select("id", F.explode(zipped_fields).alias("field", "texts"))
        .select("id", "field", "texts.*")
        .withColumn("difference", change_type)
        .where(F.isnotnull("difference"))
    )


def load_effects(pairs: DataFrame, store: RowSource, modulus: int) -> DataFrame:
    """Preview the ``effect`` of loading each staged id.

    Effects are new, replaces_damaged, same_content, loses_edit (the stored object was modified
    after creation) and refreshes. ``goes_back`` flags staged objects older than the stored version.
    """
    parsed = with_parsed_object(pairs, "co", "metadata").where(F.isnotnull("object"))
    candidates = parsed.select(
        "object.id",
        keys.row_key(F.col("object.id"), modulus).alias("row_key"),
        "pair_seq",
        "write_order",
        F.col("object.metadata.modifiedOn").alias("staged_time"),
        _object_content_digest("co").alias("staged_digest"),
    )
    stored_time = F.col("metadata.modifiedOn")
    effect = first_match(
        (F.isnull("intact"), "new"),
        (~F.col("intact"), "replaces_damaged"),
        (F.col("digest") == F.col("staged_digest"), "same_content"),
        (stored_time > F.col("metadata.createdOn"), "loses_edit"),
        otherwise="refreshes",
    )
    is_stale = (F.col("intact") & (stored_time > F.col("staged_time"))).eqNullSafe(True)
    return (
        staged.deduplicate_by_write_order(candidates, "row_key")
        .join(store.transform(_summarize_store), "row_key", "left")
        .select("id", "pair_seq", effect.alias("effect"), is_stale.alias("goes_back"))
    )


def _summarize_store(store: DataFrame) -> DataFrame:
    return with_parsed_object(
        lookups.filter_non_null_rows(store), "object_json", "metadata"
    ).select(
        "row_key",
        F.col("object.id")
        .eqNullSafe(keys.id_from_key(F.col("row_key")))
        .alias("intact"),
        "object.metadata",
        F.when(F.isnotnull("object"), _object_content_digest("object_json")).alias(
            "digest"
        ),
    )


def load_coverage(
    occurrences: DataFrame, store: DataFrame, index: DataFrame, modulus: int
) -> DataFrame:
    """Count each dataset's current specimens in the store, in the index and in both."""
    stored = lookups.get_existing_ids(store, modulus).withColumn("stored", F.lit(True))
    indexed = index.select(F.col("doc_id").alias("id"), F.lit(True).alias("indexed"))
    return (
        specimens.current_specimens(occurrences, "id")
        .join(stored, "id", "left")
        .join(indexed, "id", "left")
        .groupBy("datasetkey")
        .agg(
            F.count("*").alias("specimens"),
            F.count("stored").alias("in_store"),
            F.count("indexed").alias("in_index"),
            F.count(F.col("stored") & F.col("indexed")).alias("in_both"),
        )
        .withColumn("coverage", F.col("in_both") / F.col("specimens"))
    )

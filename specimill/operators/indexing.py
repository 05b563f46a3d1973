"""Build search documents from serialized objects and reconcile an index with its store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions import documents, keys, objects
from specimill.functions.columns import first_match
from specimill.functions.nested import nested_pointers
from specimill.operators import lookups
from specimill.operators.changes import REMOVED, RowSource, build_changes
from specimill.operators.parsing import with_parsed_document, with_parsed_object

_DOCUMENT_SOURCE_MEMBERS = ("type", "metadata")


def with_search_document(
    df: DataFrame, indexed_at: int, nested: bool = False
) -> DataFrame:
    """Add ``doc_id`` and ``doc_json`` to rows whose ``object_json`` is parseable.

    By default a document contains the object's content fields. With ``nested`` it also includes
    booleans and all values inside arrays and nested objects.
    """
    return _documents_from_parsed(
        with_parsed_object(df, "object_json", *_DOCUMENT_SOURCE_MEMBERS),
        indexed_at,
        nested,
    )


def build_store_documents(
    store: RowSource, modulus: int, indexed_at: int, nested: bool = False
) -> DataFrame:
    """Return ``row_key``, ``doc_id`` and ``doc_json`` for each valid store row."""

    def build_documents(df: DataFrame) -> DataFrame:
        valid_df = lookups.get_valid_objects(df, modulus, *_DOCUMENT_SOURCE_MEMBERS)
        return _documents_from_parsed(valid_df, indexed_at, nested).select(
            "row_key", "doc_id", "doc_json"
        )

    return store.transform(build_documents)


def _documents_from_parsed(
    parsed_df: DataFrame, indexed_at: int, nested: bool
) -> DataFrame:
    object_json = F.col("object_json")
    object_id = F.col("object.id")
    if nested:
        pointers = nested_pointers(objects.content_node(object_json))
    else:
        pointers = documents.to_pointer_map(objects.field_texts(object_json))
    system_fields = documents.system_fields(
        object_id, F.col("object.type"), F.col("object.metadata"), indexed_at
    )
    doc_json = F.to_json(documents.document_map(pointers, system_fields))
    return parsed_df.withColumns({"doc_id": object_id, "doc_json": doc_json}).drop(
        "object"
    )


def index_changes(store_changes: DataFrame, indexed_at: int, nested: bool) -> DataFrame:
    """Convert store changes into the upserts and deletes that keep the index in sync."""
    doc_id = keys.id_from_key(F.col("row_key")).alias("doc_id")
    upserts_df = with_search_document(
        store_changes.where(~F.col(REMOVED)), indexed_at, nested
    )
    return build_changes(upserts_df, store_changes.where(REMOVED).select(doc_id))


def stored_content(object_json: Column, nested: bool) -> Column:
    """Return an object's content map, which should equal its document's ``indexed_content``."""
    return (
        nested_pointers(objects.content_node(object_json))
        if nested
        else objects.field_texts(object_json)
    )


def indexed_content(document: Column, nested: bool) -> Column:
    """Return the content map of a fully parsed document."""
    return (
        documents.indexed_pointers(document)
        if nested
        else documents.indexed_texts(document)
    )


def reconcile(
    store: RowSource, index: RowSource, modulus: int, nested: bool = False
) -> DataFrame:
    """Return the sync ``status`` of every id that has a valid object or an index row.

    The status is the first match among not_indexed, orphan, bad_document, index_behind,
    index_ahead, content_differs and in_sync. Both sides are reduced to a timestamp and a digest
    before the join.
    """
    document = F.col("document")

    def summarise_documents(df: DataFrame) -> DataFrame:
        return with_parsed_document(df, "doc_json").select(
            "doc_id",
            documents.get_field_value(document, "id")
            .eqNullSafe(F.col("doc_id"))
            .alias("has_own_id"),
            documents.modified_on(document).alias("indexed_modified_on"),
            documents.get_field_value(document, documents.MODIFIED_ON).alias(
                "indexed_time_text"
            ),
            objects.content_digest(indexed_content(document, nested)).alias(
                "indexed_digest"
            ),
        )

    indexed_df = index.transform(summarise_documents).withColumnRenamed("doc_id", "id")
    stored_df = lookups.get_valid_object_details(
        store,
        modulus,
        "metadata",
        stored_modified_on=F.col("object.metadata.modifiedOn"),
        stored_digest=objects.content_digest(
            stored_content(F.col("object_json"), nested)
        ),
    )
    # Inside an array, null compares as the lowest value instead of making the comparison null.
    stored_time = F.array("stored_modified_on")
    indexed_time = F.array("indexed_modified_on")
    status = first_match(
        (F.isnull("has_own_id"), "not_indexed"),
        (F.isnull("row_key"), "orphan"),
        (~F.col("has_own_id"), "bad_document"),
        (indexed_time < stored_time, "index_behind"),
        (indexed_time > stored_time, "index_ahead"),
        (F.col("stored_digest") != F.col("indexed_digest"), "content_differs"),
        otherwise="in_sync",
    )
    return stored_df.join(indexed_df, "id", "full").select(
        "id",
        "row_key",
        "stored_modified_on",
        "indexed_modified_on",
        "indexed_time_text",
        status.alias("status"),
    )


def plan_index_repair(
    store: RowSource, index: RowSource, modulus: int, nested: bool
) -> DataFrame:
    """Return ``row_key`` and ``outcome`` (added, removed, kept or rebuilt) per ``doc_id``."""
    status = F.col("status")
    timestamps_match = F.col("indexed_time_text").eqNullSafe(
        F.col("stored_modified_on").cast("string")
    )
    outcome = first_match(
        (status == "not_indexed", "added"),
        (status == "orphan", "removed"),
        ((status == "in_sync") & timestamps_match, "kept"),
        otherwise="rebuilt",
    )
    return reconcile(store, index, modulus, nested).select(
        F.col("id").alias("doc_id"), "row_key", outcome.alias("outcome")
    )

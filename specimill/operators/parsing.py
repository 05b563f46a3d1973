"""Parse an object or document JSON column once, for reuse by downstream steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions import documents, objects
from specimill.model import LINK_FIELD, NAME_FIELD
from specimill.operators.changes import RowSource

# Maps each detail column available to reports to its source path in the object.
_OBJECT_FIELD_PATHS = {
    "id": "id",
    "object_type": "type",
    "created_by": "metadata.createdBy",
    "created_on": "metadata.createdOn",
    "modified_by": "metadata.modifiedBy",
    "modified_on": "metadata.modifiedOn",
    "txn_id": "metadata.txnId",
    "scientific_name": f"content.{NAME_FIELD}",
    "event_date": "content.eventDate",
    "content_id": "content.id",
    "target": f"content.{LINK_FIELD}",
    "content_fields": "content",
    "payload_count": "payloads",
}

# Maps each detail column to its source field in a search document. None means all fields.
_DOCUMENT_FIELDS = {
    "document_id": "id",
    "indexed_name": documents.POINTER_PREFIX + NAME_FIELD,
    "indexed_target": documents.POINTER_PREFIX + LINK_FIELD,
    "sort_name": documents.SORT_PREFIX + documents.POINTER_PREFIX + NAME_FIELD,
    "objmodified": "objmodified",
    "dtindexed": "dtindexed",
    "indexed_modified_on": documents.MODIFIED_ON,
    "catch_all_values": documents.CATCH_ALL_FIELD,
    "document_fields": None,
    "document_chars": None,
}


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, blocking pushdown of the filters and joins that depend on it.

    Spark pushes a filter or a semi-join below a projection by inlining the projected expression,
    so the value would be recomputed for every use, and its inputs shuffled instead of the result.
    Spark does not inline the output of a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(expression)))


def with_parsed_object(df: DataFrame, text: str, *members: str) -> DataFrame:
    """Add ``object``, the result of ``objects.parse_object`` for the column ``text``."""
    return with_column_no_pushdown(
        df, "object", objects.parse_object(F.col(text), *members)
    )


def with_parsed_document(
    df: DataFrame, text: str, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Add ``document``, the result of ``documents.parse_document`` for the column ``text``."""
    return with_column_no_pushdown(
        df, "document", documents.parse_document(F.col(text), field_names)
    )


def content_field(name: str, text: str = "object_json") -> Column:
    """Return a content field as a string. Requires ``content`` parsed by ``with_parsed_object``."""
    return objects.field_text(F.col(text), F.col("object.content"), name)


def with_object_details(
    df: DataFrame, *detail_columns: str, text: str = "object_json"
) -> DataFrame:
    """Add the named detail columns; null where the object is unparseable or lacks the field.

    ``content_fields`` and ``payload_count`` are counts. Only the required members are parsed.
    """

    def extract_detail(name: str) -> Column:
        path = _OBJECT_FIELD_PATHS[name]
        if name == "content_fields":
            return F.when(
                F.isnotnull("object"), objects.field_count(F.col("object.content"))
            )
        if name == "payload_count":
            return F.array_size("object.payloads")
        if path.startswith("content."):
            return content_field(path.removeprefix("content."), text)
        return F.col(f"object.{path}")

    members = {
        _OBJECT_FIELD_PATHS[name].partition(".")[0] for name in detail_columns
    } - {"id"}
    parsed_df = with_parsed_object(df, text, *sorted(members))
    return parsed_df.withColumns(
        {name: extract_detail(name) for name in detail_columns}
    ).drop("object")


def with_document_details(
    df: DataFrame, *detail_columns: str, text: str = "doc_json"
) -> DataFrame:
    """Add the named detail columns from a search document, like ``with_object_details``.

    ``document_fields``, ``document_chars`` and ``catch_all_values`` are counts.
    """
    document = F.col("document")

    def extract_detail(name: str) -> Column:
        if name == "document_fields":
            return F.array_size(F.map_keys(document))
        if name == "document_chars":
            return documents.total_characters(document)
        if name == "catch_all_values":
            return F.coalesce(
                F.array_size(document[documents.CATCH_ALL_FIELD]), F.lit(0)
            )
        if name == "indexed_modified_on":
            return documents.modified_on(document)
        return documents.get_field_value(document, _DOCUMENT_FIELDS[name])

    field_names = [_DOCUMENT_FIELDS[name] for name in detail_columns]
    parsed_df = with_parsed_document(
        df, text, None if None in field_names else field_names
    )
    return parsed_df.withColumns(
        {name: extract_detail(name) for name in detail_columns}
    ).drop("document")


def select_object_details(store: RowSource, *detail_columns: str) -> DataFrame:
    """Return ``row_key`` and ``detail_columns`` for every store row, dropping the JSON."""
    return store.transform(
        lambda df: with_object_details(df, *detail_columns).drop("object_json")
    )


def select_document_details(index: RowSource, *detail_columns: str) -> DataFrame:
    """Return ``doc_id`` and ``detail_columns`` for every index row, dropping the JSON."""
    return index.transform(
        lambda df: with_document_details(df, *detail_columns).drop("doc_json")
    )

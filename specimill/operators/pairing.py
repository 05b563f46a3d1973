"""Serialize typed objects to pairs of JSON strings, one for the store and one for the index.

Typed objects are rows with ``id``, ``type`` and the struct columns ``content`` and ``metadata``.
Nothing here is specific to specimens: ``content`` may be any flat struct of strings and numbers.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructType

from specimill.functions import documents, json_text, objects
from specimill.functions.columns import backticked


def to_pairs(typed_df: DataFrame, indexed_at: int | None = None) -> DataFrame:
    """Build ``id``, object JSON ``co`` and document JSON ``es`` in one pass without a shuffle.

    ``indexed_at`` defaults to each object's last modification time.
    """
    object_id = F.col("id")
    object_type = F.col("type")
    metadata = F.col("metadata")
    indexed_time = metadata["modifiedOn"] if indexed_at is None else indexed_at
    fields = {
        **{
            documents.POINTER_PREFIX + name: value
            for name, value in content_texts(typed_df).items()
        },
        **documents.system_fields(object_id, object_type, metadata, indexed_time),
    }
    return typed_df.withColumns({"co": object_json(typed_df), **fields}).select(
        "id", "co", documents.document_from_columns(list(fields)).alias("es")
    )


def object_json(typed_df: DataFrame) -> Column:
    """Serialize each typed object to JSON."""
    return objects.build_envelope(
        F.col("id"), F.col("type"), content_json(typed_df), F.col("metadata")
    )


def content_json(typed_df: DataFrame) -> Column:
    """Serialize the content to JSON with nulls omitted, strings quoted and numbers unquoted."""
    serialized = json_text.to_json_without_nulls(F.col("content"))
    for field in _content_schema(typed_df):
        if isinstance(field.dataType, DoubleType):
            value = F.col("content")[field.name]
            key_prefix = F.lit(json.dumps(field.name) + ":")
            default_repr = value.cast("string")
            shortest_repr = json_text.double_text(value)
            # Only scientific notation is rewritten. That is rare, and an empty search string is free.
            search_string = F.when(
                default_repr.contains("E"), F.concat(key_prefix, default_repr)
            ).otherwise("")
            serialized = F.replace(
                serialized, search_string, F.concat_ws("", key_prefix, shortest_repr)
            )
    return serialized


def content_texts(typed_df: DataFrame) -> dict[str, Column]:
    """Map each content field name to its string value, which is null where the field is missing."""
    return {
        field.name: (
            json_text.double_text(F.col("content")[field.name])
            if isinstance(field.dataType, DoubleType)
            else F.expr(f"CAST(content.{backticked(field.name)} AS string)")
        )
        for field in _content_schema(typed_df)
    }


def content_map(typed_df: DataFrame) -> Column:
    """Return the same map as ``objects.field_texts`` without serializing the object first."""
    return F.map_filter(
        _content_map_with_nulls(typed_df), lambda _, value: value.isNotNull()
    )


def content_fields(typed_df: DataFrame) -> DataFrame:
    """Return one row per content field: ``id``, ``field``, ``field_text`` and ``is_number``."""
    schema = _content_schema(typed_df)
    numeric_fields = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    # JSON has no numeric literals for non-finite values, so they are written as strings.
    is_finite = ~F.col("field_text").isin("NaN", "Infinity", "-Infinity")
    return (
        typed_df.select(
            "id",
            F.explode(_content_map_with_nulls(typed_df)).alias("field", "field_text"),
        )
        .where(F.isnotnull("field_text"))
        .withColumn("is_number", F.col("field").isin(numeric_fields) & is_finite)
    )


def explode_search_fields(typed_df: DataFrame, indexed_at: int) -> DataFrame:
    """Return one row per value in each object's document: ``id``, ``field`` and ``field_value``."""
    system_fields = documents.system_fields(
        F.col("id"), F.col("type"), F.col("metadata"), indexed_at
    )
    document = documents.document_map(
        documents.to_pointer_map(content_map(typed_df)), system_fields
    )
    return (
        typed_df.select("id", document.alias("document"))
        .select("id", F.explode_outer("document").alias("field", "texts"))
        .select("id", "field", F.explode("texts").alias("field_value"))
    )


def _content_map_with_nulls(typed_df: DataFrame) -> Column:
    values_by_field = content_texts(typed_df)
    return F.map_from_arrays(
        F.lit(list(values_by_field)), F.array(*values_by_field.values())
    )


def _content_schema(typed_df: DataFrame) -> StructType:
    return typed_df.schema["content"].dataType

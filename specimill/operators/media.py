"""Extract the images and recordings listed in a specimen record's media JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions import json_text, objects, tagged_json
from specimill.functions.columns import bind_once
from specimill.model import MEDIA_FIELD, LoadStamp
from specimill.operators import indexing, pairing, specimens

# Maps each reported media item field to its output column name.
_ITEM_COLUMNS = {
    "type": "media_type",
    "format": "media_format",
    "identifier": "identifier",
    "creator": "creator",
    "license": "license",
}


def _items(media_json: Column) -> Column:
    """Parse the media items, returning null unless the whole string is a JSON array of objects."""
    fields_ddl = ",".join(f"{name}:variant" for name in _ITEM_COLUMNS)
    parsed_items = tagged_json.parse_shallow(media_json, f"array<struct<{fields_ddl}>>")
    return bind_once(
        parsed_items, lambda items: F.when(F.forall(items, F.isnotnull), items)
    )


def explode_media_items(occurrences_df: DataFrame) -> DataFrame:
    """Return one row per media item of each current specimen, numbered from 1."""
    items_df = specimens.current_specimens(occurrences_df).select(
        "id", F.posexplode(_items(F.col(MEDIA_FIELD))).alias("position", "item")
    )
    return items_df.select(
        "id",
        (F.col("position") + 1).alias("item_no"),
        *(
            json_text.variant_string(F.col("item")[name]).alias(column)
            for name, column in _ITEM_COLUMNS.items()
        ),
    )


def structured_pairs(rows: DataFrame, stamp: LoadStamp) -> DataFrame:
    """Build object/document pairs like ``specimens.specimen_pairs``, but with nested content.

    The content also includes an ``issues`` array and a ``hasCoordinates`` flag. A valid media
    JSON string is replaced by a ``media`` array, which makes licences and formats searchable.
    """
    has_coordinates = F.isnotnull("decimallatitude") & F.isnotnull("decimallongitude")
    content = (
        F.col("content")
        .withField(MEDIA_FIELD, F.when(F.isnull("media"), F.col(MEDIA_FIELD)))
        .withField("issues", F.col("issues"))
        .withField("hasCoordinates", has_coordinates)
    )
    typed_df = (
        specimens.build_specimen_objects(specimens.with_id(rows), stamp)
        .withColumn(
            "media", F.when(_items(F.col(MEDIA_FIELD)).isNotNull(), F.col(MEDIA_FIELD))
        )
        .withColumn("content", content)
    )
    json_prefix = F.coalesce(
        F.concat(F.lit('{"media":'), "media", F.lit(",")), F.lit("{")
    )
    content_json = F.concat(
        json_prefix, F.substr(pairing.content_json(typed_df), F.lit(2))
    )
    object_json = objects.build_envelope(
        F.col("id"), F.col("type"), content_json, F.col("metadata")
    )
    serialized_df = typed_df.select("id", object_json.alias("object_json"))
    pairs_df = indexing.with_search_document(serialized_df, stamp.time_ms, nested=True)
    return pairs_df.select("id", "object_json", "doc_json").toDF("id", "co", "es")

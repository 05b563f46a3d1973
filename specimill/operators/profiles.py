"""Exact profiles of keys, staged objects, stored content and indexed fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimill.functions import documents, json_text, keys
from specimill.operators import lookups, staged
from specimill.operators.changes import RowSource
from specimill.operators.parsing import with_column_no_pushdown, with_parsed_document
from specimill.scratch import materialize


def _explode_moduli(moduli: Sequence[int]) -> Column:
    """Return a generator expression with one row per distinct ``modulus`` and its salt ``width``."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(modulus).alias("modulus"),
                    F.lit(keys.salt_width(modulus)).alias("width"),
                )
                for modulus in dict.fromkeys(moduli)
            )
        )
    )


def compute_keys_by_modulus(ids_df: DataFrame, moduli: Sequence[int]) -> DataFrame:
    """Compute the salt, padded key and unpadded key for each distinct ``object_id`` and modulus.

    If a loader does not pad its salts, lookups miss the objects whose two keys differ.
    """
    object_id = F.col("object_id")
    salt = F.col("salt")
    distinct_ids_df = ids_df.select(object_id).dropna().distinct()
    return (
        distinct_ids_df.withColumn("hash", keys.text_hash(object_id))
        .select("*", _explode_moduli(moduli))
        .withColumn("salt", F.col("hash") % F.col("modulus"))
        .select(
            object_id,
            "modulus",
            salt,
            keys.salted_key(salt, object_id).alias("unpadded_key"),
            keys.salted_key(salt, object_id, F.col("width")).alias("padded_key"),
        )
        .withColumn("keys_agree", F.col("unpadded_key") == F.col("padded_key"))
    )


def split_row_keys(store: DataFrame, strict: bool = False) -> DataFrame:
    """Split ``row_key`` into ``salt`` and ``id``. A malformed salt sets ``message`` unless strict."""
    row_key = F.col("row_key")
    key_parts_df = store.select(
        row_key,
        keys.salt_from_key(row_key, strict).alias("salt"),
        keys.id_from_key(row_key).alias("id"),
    )
    return key_parts_df.withColumn(
        "message", F.when(F.isnull("salt"), keys.malformed_key_message(row_key))
    )


def compute_salt_distribution(pairs_df: DataFrame, moduli: Sequence[int]) -> DataFrame:
    """Count objects and bytes per modulus and salt. ``load_ratio`` is 1 when there is no skew."""
    parseable_df = staged.with_object_id(pairs_df).where(F.isnotnull("id"))
    sizes_df = parseable_df.select(
        "id", "write_order", F.octet_length("co").alias("bytes")
    )
    salt_stats_df = (
        staged.deduplicate_by_write_order(sizes_df, "id")
        .withColumn("hash", keys.text_hash(F.col("id")))
        .select("hash", "bytes", _explode_moduli(moduli))
        .groupBy("modulus", (F.col("hash") % F.col("modulus")).alias("salt"))
        .agg(F.count("*").alias("objects"), F.sum("bytes").alias("object_bytes"))
    )
    all_salts_df = (
        pairs_df.sparkSession.range(1)
        .select(_explode_moduli(moduli))
        .select(
            "modulus",
            F.explode(F.sequence(F.lit(0), F.col("modulus") - 1)).alias("salt"),
        )
    )
    total_objects = F.sum("objects").over(Window.partitionBy("modulus"))
    return (
        all_salts_df.join(salt_stats_df, ["modulus", "salt"], "left")
        .fillna(0)
        .withColumn(
            "load_ratio",
            F.try_divide(F.col("objects") * F.col("modulus"), total_objects),
        )
    )


def build_region_report(store: RowSource, modulus: int) -> DataFrame:
    """Report total rows, valid rows, bytes and key bounds per key range, including empty ranges."""
    columns = ["row_key", "sound", F.octet_length("object_json").alias("bytes")]
    region_stats_df = (
        store.transform(
            lambda df: lookups.with_row_validity(df, modulus).select(*columns)
        )
        .groupBy(keys.region_of(F.col("row_key"), modulus).alias("region_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("sound").alias("sound_rows"),
            F.sum("bytes").alias("object_bytes"),
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
        )
    )
    all_regions_df = region_stats_df.sparkSession.range(modulus + 1).selectExpr(
        "int(id) AS region_no"
    )
    return all_regions_df.join(region_stats_df, "region_no", "left").fillna(0)


def profile_index_fields(index: DataFrame) -> DataFrame:
    """Profile each field's usage, size and number of documents with a truncated sort value."""
    values = F.col("texts")
    sort_value = documents.get_field_value(
        F.col("document"), F.concat(F.lit(documents.SORT_PREFIX), "field")
    )
    return (
        with_parsed_document(index, "doc_json")
        .select("document", F.explode("document").alias("field", "texts"))
        .withColumn("cut", F.length(sort_value) < F.length(F.get(values, 0)))
        .select("field", "cut", F.posexplode_outer(values).alias("position", "text"))
        .withColumn("first", F.coalesce("position", F.lit(0)) == 0)
        .groupBy("field")
        .agg(
            F.count_if("first").alias("doc_count"),
            F.count("position").alias("value_count"),
            F.sum(F.length("text")).alias("total_chars"),
            F.max(F.length("text")).alias("max_chars"),
            F.count_if(F.col("first") & F.col("cut")).alias("cut_docs"),
        )
        .fillna(0)
    )


def profile_content_fields(store: DataFrame, modulus: int) -> DataFrame:
    """Count string, numeric and other values per object type and content field."""
    value_type = F.col("kind")
    fields_df = (
        lookups.get_valid_objects(store, modulus, "type", "content")
        .where(F.isnotnull("object.type"))
        .select(
            F.col("object.type").alias("object_type"),
            F.posexplode_outer("object.content").alias("position", "field", "value"),
        )
    )
    # Count each object once: on its first field, or on the null row emitted for empty content.
    counts_df = materialize(
        with_column_no_pushdown(
            fields_df, "kind", json_text.variant_kind(F.col("value"))
        )
        .groupBy("object_type", "field")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("objects"),
            F.count_if(value_type == "string").alias("strings"),
            F.count_if(value_type == "number").alias("numbers"),
            F.count_if(~value_type.isin("string", "number")).alias("other_values"),
            F.max(
                F.when(value_type == "string", F.length(F.col("value").cast("string")))
            ).alias("max_length"),
        )
    )
    totals_df = counts_df.groupBy("object_type").agg(
        F.sum("objects").alias("type_objects")
    )
    return (
        counts_df.where(F.isnotnull("field"))
        .join(totals_df, "object_type")
        .select(
            "object_type",
            "field",
            "type_objects",
            "strings",
            "numbers",
            "other_values",
            "max_length",
            F.expr("strings + numbers = type_objects").alias("always_filled"),
        )
    )

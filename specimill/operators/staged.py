"""Operations on staged pairs, as returned by ``sources.pairs.read_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill.functions import documents, keys, objects
from specimill.functions.columns import first_match
from specimill.operators import indexing
from specimill.operators.grouping import broadcast_if_small, first_per_key
from specimill.operators.parsing import (
    with_column_no_pushdown,
    with_parsed_document,
    with_parsed_object,
)
from specimill.scratch import materialize

# Ids with more rows than this are reduced to their last write before the JSON is shuffled.
_PRE_DEDUP_THRESHOLD = 1000


def with_object_id(pairs: DataFrame) -> DataFrame:
    """Add each object's ``id`` (null if unreadable), keeping ``es`` only for unreadable objects."""
    pairs_with_id = with_column_no_pushdown(pairs, "id", objects.object_id(F.col("co")))
    return pairs_with_id.withColumn("es", F.when(F.isnull("id"), F.col("es")))


def with_document_id(pairs: DataFrame) -> DataFrame:
    """Add ``doc_id`` (null if unreadable), keeping ``co`` only for unreadable documents."""
    pairs_with_id = with_column_no_pushdown(
        pairs, "doc_id", documents.document_id(F.col("es"))
    )
    return pairs_with_id.withColumn("co", F.when(F.isnull("doc_id"), F.col("co")))


def split_objects(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pairs into readable objects (with ``id``) and unreadable ones (with ``reason``).

    The JSON is parsed only once, regardless of how often either result is used.
    """
    return _split(materialize(with_object_id(pairs)), "id", "unreadable_object")


def split_documents(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split like ``split_objects``, returning readable documents as ``doc_id`` and ``doc_json``."""
    readable, unreadable = _split(
        materialize(with_document_id(pairs)), "doc_id", "unreadable_document"
    )
    return readable.drop("co").withColumnRenamed("es", "doc_json"), unreadable


def _split(pairs: DataFrame, key: str, reason: str) -> tuple[DataFrame, DataFrame]:
    unreadable = pairs.where(F.isnull(key)).select("pair_seq", "co", "es")
    return pairs.where(F.isnotnull(key)), unreadable.withColumn("reason", F.lit(reason))


def deduplicate_by_write_order(pairs: DataFrame, key: str) -> DataFrame:
    """Return the last written row for each key."""
    return first_per_key(pairs, [key], F.desc("write_order"))


def repartition_and_deduplicate(
    pairs: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Keep the last write per key in ``num_partitions`` partitions, shuffling the JSON once."""
    hot_keys = materialize(
        pairs.groupBy(key)
        .agg(F.count("*").alias("copies"), F.max("write_order").alias("last"))
        .where(F.col("copies") > _PRE_DEDUP_THRESHOLD)
    )
    pre_deduped = pairs.join(broadcast_if_small(hot_keys), key, "left")
    pre_deduped = pre_deduped.where("last IS NULL OR write_order = last").select(
        *pairs.columns
    )
    return deduplicate_by_write_order(pre_deduped.repartition(num_partitions, key), key)


def to_cells(df: DataFrame, regions: int) -> DataFrame:
    """Convert ``id`` and ``co`` to the ``salt``, ``row_key`` and ``cell_value`` of a cell."""
    row_key = keys.salted_key(F.col("salt"), F.col("id"), keys.salt_width(regions))
    return (
        df.withColumn("salt", keys.salt(F.col("id"), regions))
        .withColumns({"row_key": row_key, "cell_value": F.col("co")})
        .drop("id", "co")
    )


def check_consistency(pairs: DataFrame, nested: bool = False) -> DataFrame:
    """Compare each pair's object and document, reporting the first mismatch or ``consistent``."""
    document = F.col("document")
    document_id = documents.get_field_value(document, "id")
    stored_times = F.array("object.metadata.createdOn", "object.metadata.modifiedOn")
    indexed_times = F.array(
        documents.get_field_value(document, documents.CREATED_ON),
        documents.get_field_value(document, documents.MODIFIED_ON),
    )
    stored_content = objects.sort_by_field_name(
        indexing.stored_content(F.col("co"), nested)
    )
    indexed_content = objects.sort_by_field_name(
        indexing.indexed_content(document, nested)
    )
    status = first_match(
        (F.isnull("object"), "unreadable_object"),
        (document.isNull(), "unreadable_document"),
        (F.col("object.id") != document_id, "id_differs"),
        (stored_times.cast("array<string>") != indexed_times, "time_differs"),
        (stored_content != indexed_content, "content_differs"),
        otherwise="consistent",
    )
    return with_parsed_document(
        with_parsed_object(pairs, "co", "metadata"), "es"
    ).select(
        "pair_seq",
        F.col("object.id").alias("object_id"),
        document_id.alias("document_id"),
        status.alias("status"),
    )

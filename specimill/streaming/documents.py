"""Stream staged pairs into the search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from specimill.functions import objects
from specimill.operators.grouping import first_per_key
from specimill.operators.parsing import select_document_details, with_document_details
from specimill.scratch import materialize
from specimill.sources.keyed_table import KeyedTable
from specimill.sources.quarantine import Quarantine
from specimill.sources.stores import SearchIndex
from specimill.streaming.runner import StreamConfig, in_step


def indexed_pairs(spark: SparkSession, config: StreamConfig) -> KeyedTable:
    """Open the state table of each indexed document's modification time and, if streamed, source pair."""
    schema = """doc_id string, indexed_modified_on bigint, pair_seq bigint,
        tie_break struct<txn_id:bigint,digest:string>"""
    return config.table(spark, "indexed_pairs", schema, ["doc_id"])


def stream_to_index(
    spark: SparkSession, config: StreamConfig, index_path: str, quarantine: Quarantine
) -> StreamingQuery:
    """Upsert incoming documents into the index without overwriting newer versions.

    The latest modification time wins, with nulls treated as oldest. On a tie, a pair takes precedence
    over a pre-existing document, and a higher ``pair_seq`` over a lower one. Pairs without a ``pair_seq``
    are ranked by their object's ``txnId`` and then by a digest, so arrival order never matters.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = with_document_details(
            batch_df, "document_id", "indexed_modified_on", text="es"
        )
        parsed_df = parsed_df.withColumnRenamed("document_id", "doc_id")
        incoming_df = materialize(parsed_df.withColumn("tie_break", _tie_break()))
        unreadable_df = incoming_df.where(F.isnull("doc_id")).select(*batch_df.columns)
        quarantine.set_aside_batch(
            "pairs",
            unreadable_df.withColumn("reason", F.lit("unreadable_document")),
            batch_id,
        )
        index = SearchIndex(spark, index_path)
        versions = indexed_pairs(spark, config)
        with in_step(versions, index, lambda: _get_indexed_versions(index, versions)):
            upserts_df = materialize(
                _select_documents_to_upsert(
                    incoming_df.where(F.isnotnull("doc_id")), versions
                )
            )
            index.put(upserts_df)
            versions.put(upserts_df)
            config.tidy(batch_id, versions, targets=[index])

    return config.start(config.read(spark, "object_pairs"), process_batch)


def _tie_break() -> Column:
    txn_id = objects.parse_object(F.col("co"), "metadata")["metadata"]["txnId"]
    tie_break = F.struct(txn_id.alias("txn_id"), F.sha2("es", 256).alias("digest"))
    return F.when(F.isnull("pair_seq"), tie_break)


def _get_indexed_versions(index: SearchIndex, versions: KeyedTable) -> DataFrame:
    """Return each indexed document's version, clearing pair metadata recorded for another timestamp."""
    tracked_df = versions.read().withColumnRenamed("indexed_modified_on", "origin_time")
    is_current = F.col("origin_time").eqNullSafe(F.col("indexed_modified_on"))
    return (
        select_document_details(index, "indexed_modified_on")
        .join(tracked_df, "doc_id", "left")
        .withColumns(
            {
                name: F.when(is_current, F.col(name))
                for name in ("pair_seq", "tie_break")
            }
        )
    )


def _select_documents_to_upsert(valid_df: DataFrame, versions: KeyedTable) -> DataFrame:
    """Return the latest incoming document for each id, unless the index has a newer version."""
    # In a struct, null compares as the lowest value.
    version = F.struct("indexed_modified_on", "pair_seq", "tie_break")
    existing_df = versions.read(only=valid_df).select(
        "doc_id", version.alias("to_beat")
    )
    return (
        first_per_key(valid_df, ["doc_id"], version.desc())
        .join(existing_df, "doc_id", "left")
        .where(F.isnull("to_beat") | (version >= F.col("to_beat")))
        .select(F.col("es").alias("doc_json"), *versions.schema.names)
    )

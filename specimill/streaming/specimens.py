"""Structured Streaming jobs over occurrence rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from specimill import files
from specimill.functions import keys
from specimill.operators import pairing, specimens
from specimill.operators.changes import REMOVED
from specimill.scratch import materialize
from specimill.sources.pairs import write_pairs
from specimill.sources.quarantine import Quarantine
from specimill.sources.stores import ObjectStore
from specimill.streaming.runner import StreamConfig

_VERSION_SCHEMA = "row_key string, lastinterpreted timestamp_ntz"


def stream_pairs(
    spark: SparkSession, config: StreamConfig, target_path: str, quarantine: Quarantine
) -> StreamingQuery:
    """Append one pair per specimen version to ``target_path``, using the version's timestamp."""
    files.ensure_directory(spark, target_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.set_aside_batch(
            "specimens", specimens.get_specimens_without_key(batch_df), batch_id
        )
        versions_df = config.first_arrivals(
            specimens.specimen_rows(batch_df), batch_id, ["lastinterpreted", "recordid"]
        )
        pairs_df = specimens.specimen_pairs(
            versions_df, specimens.load_stamp_from_version()
        )
        files.write_batch_once(
            spark, target_path, batch_id, lambda path: write_pairs(pairs_df, path)
        )

    return config.start(
        config.read(spark, "occurrences").where(specimens.is_specimen()), process_batch
    )


def stream_to_store(
    spark: SparkSession, config: StreamConfig, store_path: str
) -> StreamingQuery:
    """Sync the object store to contain exactly the current specimens from the stream so far.

    The latest version of every record, including non-specimens, is tracked in a state table so
    that a late-arriving older row cannot restore an object deleted by a newer one.
    """
    modulus = ObjectStore(spark, store_path).modulus

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(_get_latest_changes(batch_df, modulus))
        version_table = config.table(spark, "versions", _VERSION_SCHEMA, ["row_key"])
        state_df = version_table.read(only=changes_df).withColumnRenamed(
            "lastinterpreted", "newest"
        )
        newer_df = changes_df.join(state_df, "row_key", "left").where(
            "newest IS NULL OR lastinterpreted > newest"
        )
        store = ObjectStore(spark, store_path)
        store.merge(newer_df)
        version_table.put(newer_df)
        config.tidy(batch_id, version_table, targets=[store])

    source_df = config.read(spark, "occurrences").select(
        *specimens.SOURCE_COLUMNS, "lastinterpreted"
    )
    return config.start(source_df, process_batch)


def _get_latest_changes(df: DataFrame, modulus: int) -> DataFrame:
    """Return a store upsert or delete for the latest version of each record in ``df``."""
    objects_df = specimens.build_specimen_objects(
        specimens.current_rows(df), specimens.load_stamp_from_version()
    )
    return objects_df.select(
        keys.row_key(F.col("id"), modulus).alias("row_key"),
        F.when(specimens.is_specimen(), pairing.object_json(objects_df)).alias(
            "object_json"
        ),
        (~specimens.is_specimen()).alias(REMOVED),
        "lastinterpreted",
    )

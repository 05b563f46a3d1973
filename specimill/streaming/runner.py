"""Utilities for streaming Parquet files from a folder and deduplicating rows across batches."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from specimill.operators.grouping import first_per_key
from specimill.scratch import materialize, scratch_scope
from specimill.sources.keyed_table import KeyedTable
from specimill.sources.tables import SCHEMAS

# By default, Spark ignores files more than a week older than the newest one it has seen.
_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for a stream's file source, checkpoint and state tables.

    Without a trigger ``interval``, such as ``"1 minute"``, the stream processes available files and stops.
    Each batch leaves pending changes in the tables that it writes. Every ``compact_every`` batches,
    the stream compacts its state tables and, with ``compact_targets``, the store and index.
    """

    source: str
    state_folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    compact_every: int = 100
    compact_targets: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the source as a stream, using the schema of the given standard table."""
        reader = spark.readStream.schema(SCHEMAS[table]).options(**_SOURCE_OPTIONS)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so that the source can be either a single file or a folder.
        parent, name = posixpath.split(self.source.rstrip("/"))
        return reader.parquet(posixpath.join(parent, f"{{{name}}}"))

    def start(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Run ``process_batch`` on each batch of ``rows``, resuming from the checkpoint if one exists."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            rows.writeStream.foreachBatch(process_batch_with_cleanup)
            .option("checkpointLocation", f"{self.state_folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def table(
        self, spark: SparkSession, name: str, schema: str, keys: Sequence[str]
    ) -> KeyedTable:
        """Open one of the stream's state tables, creating it empty on first use."""
        return open_or_create_table(spark, f"{self.state_folder}/{name}", schema, keys)

    def tidy(
        self,
        batch_id: int,
        *state_tables: KeyedTable,
        targets: Sequence[KeyedTable] = (),
    ) -> None:
        """Compact the state tables, and ``targets`` if enabled, every ``compact_every`` batches."""
        if (batch_id + 1) % self.compact_every == 0:
            for table in [*state_tables, *(targets if self.compact_targets else ())]:
                table.compact()

    def first_arrivals(
        self, batch_df: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> DataFrame:
        """Deduplicate the batch by key and drop keys seen in earlier batches.

        Keys are stored with the id of their first batch, so a replay returns the same result. The
        first key column should increase over time: the lookup is limited to the batch's range of it.
        """
        current_batch = F.lit(batch_id).cast("bigint")
        keys_df = materialize(
            batch_df.select(*keys).distinct().withColumn("batch_id", current_batch)
        )
        state_table = self.table(
            batch_df.sparkSession, "arrivals", keys_df.schema.toDDL(), keys
        )
        seen_df = state_table.read().where(
            _min_max_filter(keys_df, keys[0]) & (F.col("batch_id") < current_batch)
        )
        state_table.put(keys_df.join(seen_df, list(keys), "left_anti"))
        self.tidy(batch_id, state_table)
        return first_per_key(batch_df, keys).join(seen_df, list(keys), "left_anti")


def _min_max_filter(rows: DataFrame, name: str) -> Column:
    # Collect the bounds as strings to avoid time zone conversion through a Python datetime.
    bounds = rows.agg(F.min(name).cast("string"), F.max(name).cast("string")).first()
    return F.col(name).between(
        *(F.lit(bound).cast(rows.schema[name].dataType) for bound in bounds)
    )


def open_or_create_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> KeyedTable:
    """Open the table at ``path``, creating an empty one if it does not exist."""
    if KeyedTable.exists(spark, path):
        return KeyedTable(spark, path)
    return KeyedTable.define(spark, path, schema, keys)


@contextmanager
def in_step(
    summary: KeyedTable, target: KeyedTable, rows: Callable[[], DataFrame]
) -> Iterator[None]:
    """Keep a narrow ``summary`` in sync with a wide ``target``; the enclosed block must update both.

    The summary is rebuilt from ``rows`` only if the target changed independently: on the first
    batch, after another job's write, or after a batch that failed between the two writes.
    """
    if summary.properties.get("follows") != target.version:
        summary.rewrite(rows(), sort=False)
    yield
    summary.set_properties(follows=target.version)

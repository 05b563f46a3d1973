"""Full and incremental backfills of the store and index from the source table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill import files
from specimill.functions import keys
from specimill.model import DEFAULT_MODULUS, LoadStamp
from specimill.operators import comparison, pairing, specimens, staged
from specimill.operators.changes import build_changes
from specimill.plans import loading
from specimill.scratch import materialize
from specimill.sources.cells import write_cells
from specimill.sources.pairs import read_pairs, write_pairs
from specimill.sources.quarantine import Quarantine
from specimill.sources.stores import ObjectStore, SearchIndex
from specimill.sources.tables import compressed_parquet_writer, read_table

_PAIR_SCHEMA = "id string, co string, es string"


@dataclass(frozen=True)
class BackfillConfig:
    """Source, targets and options for a backfill. Upserts into existing tables unless ``recreate``.

    With ``compact``, the loaded deltas are merged into each table's base once, at the end.
    """

    source_database: str
    store: str
    index: str
    work_folder: str
    salt_modulus: int = DEFAULT_MODULUS
    recreate: bool = False
    compact: bool = False
    strict: bool = False


class Backfill:
    """A resumable full load of all current specimens.

    A stage is complete only once it is recorded in the work folder's progress file. Each attempt
    writes to its own folder, so partial output from a crash is never read.
    A restart resumes from the pairs already staged, and therefore keeps their timestamps.
    """

    def __init__(self, spark: SparkSession, config: BackfillConfig):
        keys.check_modulus(config.salt_modulus)
        self._spark, self._config = spark, config
        self.quarantine = Quarantine(f"{config.work_folder}/quarantine", config.strict)
        self._progress = files.StateFile(spark, f"{config.work_folder}/progress")
        checkpoint_config = asdict(replace(config, compact=False, strict=False))
        if not self._progress.version:
            self._progress.save(config=checkpoint_config, loaded_salts=[])
        if self._progress["config"] != checkpoint_config:
            raise ValueError(
                f"{config.work_folder} belongs to a backfill with other settings"
            )

    def run(self, stamp: LoadStamp) -> None:
        """Run all remaining stages."""
        self.write_pairs(stamp)
        self.load_store()
        self.load_index()
        if self._config.compact:
            spark, config = self._spark, self._config
            for table in (
                ObjectStore(spark, config.store),
                SearchIndex(spark, config.index),
            ):
                if len(table.folders_in_use()) > 1:
                    table.compact()

    def write_pairs(self, stamp: LoadStamp) -> None:
        """Stage the source as pairs. No other stage reads the source or uses ``stamp``."""
        if "pairs" not in self._progress:
            config = self._config
            folder = self._attempt_folder("pairs")
            occurrences = read_table(self._spark, config.source_database, "occurrences")
            self.quarantine.set_aside(
                "specimens", specimens.get_specimens_without_key(occurrences)
            )
            # Records with the same dataset and name share many values, so sorting aids compression.
            current = specimens.current_specimens(occurrences)
            sorted_rows = current.sortWithinPartitions("datasetkey", "scientificname")
            compressed_parquet_writer(
                specimens.specimen_pairs(sorted_rows, stamp)
            ).parquet(folder)
            self._progress.save(pairs=folder)

    def pairs(self) -> DataFrame:
        """Read the staged pairs, one per ``id``. That column lets later stages skip parsing."""
        return self._spark.read.schema(_PAIR_SCHEMA).parquet(self._progress["pairs"])

    def load_store(self, salts: Collection[int] | None = None) -> None:
        """Load the given salts (all by default), skipping any that are already loaded."""
        loaded = set(self._progress["loaded_salts"])
        pending = (
            set(range(self._config.salt_modulus) if salts is None else salts) - loaded
        )
        if pending:
            cell_folder = self._cell_folder()
            self._prepare_targets()
            store = ObjectStore(self._spark, self._config.store)
            loading.bulk_load(cell_folder, store, pending, compact=False)
            self._progress.save(loaded_salts=sorted(loaded | pending))

    def load_index(self) -> None:
        """Index the staged documents. Their ids are distinct, so this needs no shuffle."""
        if "indexed" not in self._progress:
            documents = self.pairs().select("id", "es").toDF("doc_id", "doc_json")
            self._prepare_targets()
            SearchIndex(self._spark, self._config.index).put(documents)
            self._progress.save(indexed=True)

    def _cell_folder(self) -> str:
        if "cells" not in self._progress:
            regions = self._config.salt_modulus
            folder = self._attempt_folder("cells")
            write_cells(
                staged.to_cells(self.pairs().select("id", "co"), regions),
                folder,
                regions,
            )
            self._progress.save(cells=folder)
        return self._progress["cells"]

    def _prepare_targets(self) -> None:
        """Recreate both tables if configured: once, and only when replacement data is staged."""
        config = self._config
        if config.recreate and "recreated" not in self._progress:
            ObjectStore.create(
                self._spark, config.store, config.salt_modulus, replace=True
            )
            SearchIndex.create(self._spark, config.index, replace=True)
            self._progress.save(recreated=True)

    def _attempt_folder(self, stage: str) -> str:
        return files.unique_child_path(
            files.qualify_path(self._spark, self._config.work_folder), stage
        )


def incremental_backfill(
    occurrences: DataFrame, store: ObjectStore, target: str, stamp: LoadStamp
) -> DataFrame:
    """Upsert or delete only the specimen objects that differ from the source.

    Index changes are written to ``target``: ``pairs`` to index and ``deleted_ids`` to remove.
    Both are written before the store changes, since a rerun would no longer find the differences.
    Returns each ``id`` with its ``outcome``.
    """
    files.require_absent(store.spark, target)
    changes = materialize(
        comparison.source_changes(occurrences, store, store.modulus, stamp)
    )
    upserts = changes.where(F.col("outcome").isin("created", "updated"))
    deleted_ids = changes.where(F.col("outcome") == "deleted").select("id")
    write_pairs(pairing.to_pairs(upserts), f"{target}/pairs")
    deleted_ids.write.parquet(f"{target}/deleted_ids")

    serialized = upserts.select("id", pairing.object_json(upserts).alias("object_json"))
    row_key = keys.row_key(F.col("id"), store.modulus)
    store.merge(build_changes(serialized, deleted_ids).withColumn("row_key", row_key))
    return changes.select("id", "outcome")


def index_increment(folder: str, index: SearchIndex) -> None:
    """Apply the ``incremental_backfill`` output in ``folder`` to the index in a single merge."""
    documents = staged.with_document_id(read_pairs(index.spark, f"{folder}/pairs"))
    deleted_ids = (
        index.spark.read.schema("id string")
        .parquet(f"{folder}/deleted_ids")
        .toDF("doc_id")
    )
    index.merge(
        build_changes(documents.withColumnRenamed("es", "doc_json"), deleted_ids)
    )

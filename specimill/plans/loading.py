"""Bulk load stages, each of which can be run and rerun independently.

source table -> pair files -> search index
                           -> cell files -> object store
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill import files
from specimill.functions import keys
from specimill.model import MAX_NAME_LENGTH, LoadStamp
from specimill.operators import media, specimens, staged
from specimill.scratch import materialize
from specimill.sources.bulk_actions import write_bulk_actions
from specimill.sources.cells import read_cells, sortable_splits, write_cells
from specimill.sources.pairs import write_pairs
from specimill.sources.quarantine import Quarantine
from specimill.sources.stores import ObjectStore, SearchIndex
from specimill.sources.tables import repartition_small_input

INDEX_WRITERS = 80


def generate_pairs(
    occurrences: DataFrame,
    target: str,
    quarantine: Quarantine,
    stamp: LoadStamp,
    file_format: str = "parquet",
    validate: bool = False,
    max_name_length: int = MAX_NAME_LENGTH,
    nested: bool = False,
) -> None:
    """Stage a pair for every specimen row that has a key, in one pass without a shuffle.

    With ``validate``, a row also needs a name of at most ``max_name_length`` characters. Rejected
    specimen rows are quarantined with all columns. For ``nested``, see ``media.structured_pairs``.
    """
    files.require_absent(occurrences.sparkSession, target)
    if validate:
        validated = specimens.validate_specimens(occurrences, max_name_length)
        is_valid = F.col("outcome") == "valid"
        valid_rows = validated.where(is_valid)
        rejected_rows = validated.where(~is_valid).withColumnRenamed(
            "outcome", "reason"
        )
    else:
        valid_rows = specimens.specimen_rows(occurrences)
        rejected_rows = specimens.get_specimens_without_key(occurrences)
    quarantine.set_aside("specimens", rejected_rows)
    to_pairs = media.structured_pairs if nested else specimens.specimen_pairs
    write_pairs(
        to_pairs(repartition_small_input(valid_rows), stamp),
        target,
        file_format,
        nested,
    )


def generate_trial_pairs(
    occurrences: DataFrame,
    target: str,
    stamp: LoadStamp,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Stage a deterministic sample of every dataset for a trial load, and return the sample."""
    files.require_absent(occurrences.sparkSession, target)
    sample = materialize(specimens.sample_by_dataset(occurrences, one_in, seed))
    # Group by a column other than the join key, so Spark can still split skewed join partitions.
    sampled_rows = specimens.current_specimens(
        occurrences.join(sample, "recordid", "left_semi"), "id"
    )
    write_pairs(specimens.specimen_pairs(sampled_rows, stamp), target)
    return sample


def index_pairs(
    pairs: DataFrame,
    index: SearchIndex,
    quarantine: Quarantine,
    writers: int = INDEX_WRITERS,
) -> DataFrame:
    """Upsert staged documents into the index by id (last write wins). Returns the written rows."""
    return index.put(prepare_latest_documents(pairs, quarantine, writers))


def prepare_latest_documents(
    pairs: DataFrame, quarantine: Quarantine, writers: int
) -> DataFrame:
    """Quarantine unreadable documents and return the latest per id, in one partition per writer."""
    return staged.repartition_and_deduplicate(
        prepare_readable_documents(pairs, quarantine, writers), "doc_id", writers
    )


def prepare_readable_documents(
    pairs: DataFrame, quarantine: Quarantine, writers: int
) -> DataFrame:
    """Validate ``writers``, quarantine unreadable documents and return the readable ones."""
    if writers <= 0:
        raise ValueError(f"There must be at least one writer, not {writers}")
    readable, unreadable = staged.split_documents(pairs)
    quarantine.set_aside("pairs", unreadable)
    return readable


def export_bulk_actions(pairs: DataFrame, target: str, quarantine: Quarantine) -> None:
    """Write every readable staged document as a bulk action for an external search service."""
    files.require_absent(pairs.sparkSession, target)
    readable, unreadable = staged.split_documents(pairs)
    quarantine.set_aside("pairs", unreadable)
    write_bulk_actions(readable, target)


def generate_cells(
    pairs: DataFrame,
    regions: int,
    target: str,
    quarantine: Quarantine,
    one_per_key: bool = False,
    file_per_salt: bool = False,
) -> None:
    """Write the staged objects as cell files for a store with ``regions`` salts.

    Key ranges do not overlap, so all duplicates of an id go to one writer. For heavily duplicated
    ids, use ``one_per_key`` to shuffle and write only the latest cell, which is all a load keeps.
    """
    keys.check_modulus(regions)
    files.require_absent(pairs.sparkSession, target)
    readable, unreadable = staged.split_objects(pairs)
    quarantine.set_aside("pairs", unreadable)
    objects = readable.select("id", "co", "write_order")
    if one_per_key:
        objects = staged.deduplicate_by_write_order(objects, "id").drop("write_order")
    write_cells(staged.to_cells(objects, regions), target, regions, file_per_salt)


def bulk_load(
    cell_folder: str,
    store: ObjectStore,
    salts: Collection[int] | None = None,
    compact: bool = True,
) -> DataFrame:
    """Upsert cell files into the store, optionally restricted to the given ``salts``.

    Returns the loaded rows. The store is rewritten in key order unless ``compact`` is false.
    """
    cell_files = read_cells(store.spark, cell_folder)
    if cell_files.regions != store.modulus:
        raise ValueError(
            f"The cells are salted for {cell_files.regions} regions, but the store has {store.modulus}"
        )
    cells = (
        cell_files.cells
        if salts is None
        else cell_files.cells.where(F.col("salt").isin(*salts))
    )
    if "write_order" in cells.columns:
        cells = staged.deduplicate_by_write_order(cells, "row_key")
    with sortable_splits(store.spark, cell_folder):
        return store.put(cells.withColumnRenamed("cell_value", "object_json"), compact)

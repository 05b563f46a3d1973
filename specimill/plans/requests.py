"""Jobs that apply batches of store requests and propagate the changes to the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill import files
from specimill.operators import indexing, replay
from specimill.operators.changes import REMOVED
from specimill.scratch import materialize
from specimill.sources.bulk_actions import write_bulk_actions
from specimill.sources.quarantine import Quarantine
from specimill.sources.stores import ObjectStore, SearchIndex


def _process_requests(
    requests: DataFrame, store: ObjectStore, quarantine: Quarantine
) -> tuple[DataFrame, DataFrame]:
    """Quarantine rejected requests, and return all outcomes and the store changes to apply."""
    outcomes = materialize(replay.serve(requests, store.read(), store.modulus))
    quarantine.set_aside("requests", replay.refused(outcomes, requests))
    return outcomes, replay.store_changes(replay.last_writes(outcomes), requests)


def apply_requests(
    requests: DataFrame,
    store: ObjectStore,
    quarantine: Quarantine,
    compact: bool = False,
) -> DataFrame:
    """Apply requests of any type in ``request_id`` order as one merge. Returns the outcomes."""
    outcomes, changes = _process_requests(requests, store, quarantine)
    store.merge(changes, compact)
    return outcomes


def apply_and_index(
    requests: DataFrame,
    store: ObjectStore,
    index: SearchIndex,
    quarantine: Quarantine,
    indexed_at: int,
    bulk_folder: str | None = None,
) -> DataFrame:
    """Apply requests like ``apply_requests`` and keep the index in sync. Returns the outcomes.

    If ``bulk_folder`` is given, new documents are also written there as bulk actions. The store is
    updated last, so a retry after an earlier failure produces the same outcomes and documents.
    """
    if bulk_folder:
        files.require_absent(store.spark, bulk_folder)
    outcomes, changes = _process_requests(requests, store, quarantine)
    changes = materialize(changes)
    documents = index.merge(indexing.index_changes(changes, indexed_at, index.nested))
    if bulk_folder:
        write_bulk_actions(documents.where(~F.col(REMOVED)), bulk_folder)
    store.merge(changes)
    return outcomes


def upsert(requests: DataFrame, store: ObjectStore) -> DataFrame:
    """Upsert the latest create or update request for each id. Returns the upserted rows."""
    upserts = materialize(replay.last_puts(requests, store.modulus))
    store.put(upserts)
    return upserts

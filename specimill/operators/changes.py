"""The changeset format that operators use to describe upserts and deletes on a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMOVED = "removed"


class RowSource(Protocol):
    """The rows of a store or an index: a DataFrame, or a keyed table with pending changes."""

    def transform(self, func: Callable[[DataFrame], DataFrame], /) -> DataFrame:
        """Apply a row-wise transformation that preserves the key column."""


def build_changes(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Union rows to upsert and keys to delete into one changeset with a ``removed`` flag."""
    return upserts.withColumn(REMOVED, F.lit(False)).unionByName(
        deletes.withColumn(REMOVED, F.lit(True)), allowMissingColumns=True
    )


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the upserts and deletes in ``changes``, which must have at most one row per key."""
    unchanged = df.join(changes.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(changes.where(~F.col(REMOVED)).drop(REMOVED))

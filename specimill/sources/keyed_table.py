"""Merge-on-read Parquet tables with one row per key and atomic writes.

A table consists of a *base* folder plus the change folders written since. A state file lists them,
and saving it commits a write: a job that fails before the commit leaves the table unchanged.
Change folders accumulate until a job calls ``compact``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specimill import files
from specimill.operators.changes import REMOVED, apply_changes
from specimill.operators.grouping import first_per_key
from specimill.sources.tables import compressed_parquet_writer, repartition_small_input

# Each folder that is filtered separately adds a branch to the query plan.
_MAX_FOLDERS_FILTERED_SEPARATELY = 8


class KeyedTable:
    """A snapshot of an existing table at open time, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._state = _state_file(spark, path)
        if not self.version:
            raise FileNotFoundError(f"There is no table at {path}")
        self.schema = StructType.fromDDL(self._state["schema"])
        self.keys: list[str] = self._state["keys"]
        self.properties: dict[str, Any] = self._state["properties"]

    @classmethod
    def define(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        initial_rows: str | None = None,
        replace: bool = False,
        **properties: Any,
    ) -> Self:
        """Create a table, replacing an existing one only if ``replace`` is set.

        The table starts empty unless ``initial_rows`` points to Parquet data, which is read in place
        and never modified.
        """
        state = _state_file(spark, path)
        if state.version and not replace:
            raise FileExistsError(f"There is already a table at {path}")
        base_path = files.qualify_path(spark, initial_rows) if initial_rows else None
        state.save(
            schema=schema,
            keys=list(keys),
            properties=properties,
            base=base_path,
            changes=[],
        )
        return cls(spark, path)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at ``path``."""
        return _state_file(spark, path).version > 0

    @property
    def version(self) -> int:
        """The table version, which increases with every write."""
        return self._state.version

    def set_properties(self, **properties: Any) -> None:
        """Persist table properties for all subsequent readers and writers."""
        if self.properties | properties != self.properties:
            self._state.save(properties=self.properties | properties)
            self.properties = self._state["properties"]

    def folders_in_use(self) -> list[str]:
        """List the current snapshot's folders. Cleaning up older ones is left to the table's owner."""
        return [
            folder
            for folder in (self._state["base"], *self._state["changes"])
            if folder
        ]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``only``.

        Later writes are not visible in the result. ``only`` is applied before base and changes are
        merged, so looking up a small batch of keys scans the table without shuffling it.
        """
        if only is None:
            return self._merged(self._base())
        keys_df = only.select(*self.keys).distinct()
        return self._merged(
            self._base(), lambda df: df.join(keys_df, self.keys, "left_semi")
        )

    def transform(self, func: Callable[[DataFrame], DataFrame], /) -> DataFrame:
        """Compute ``func(read())`` for a row-wise function that preserves the key columns.

        ``func`` runs before base and changes are merged, so the merge shuffles only its output.
        """
        folders, layers = self._state["changes"], [
            self._base().withColumn(REMOVED, F.lit(False))
        ]
        older = folders[:-_MAX_FOLDERS_FILTERED_SEPARATELY]
        newer = folders[-_MAX_FOLDERS_FILTERED_SEPARATELY:]
        layers += [
            self._changes(group)
            for group in (older, *([folder] for folder in newer))
            if group
        ]
        base_df, *change_dfs = (
            layer.where(~F.col(REMOVED)).select(self.schema.names) for layer in layers
        )
        results = [func(repartition_small_input(base_df, packed=self._owns_base()))]
        results += [func(repartition_small_input(df, packed=True)) for df in change_dfs]
        if not folders:
            return results[0]
        changed_keys_df = _union_layers(
            [layer.select(*self.keys) for layer in layers]
        ).where("_layer > 0")
        latest_layer_df = changed_keys_df.groupBy(*self.keys).agg(
            F.max("_layer").alias("_latest")
        )
        joined_df = _union_layers(results).join(latest_layer_df, self.keys, "left")
        return joined_df.where("_layer = coalesce(_latest, 0)").select(
            results[0].columns
        )

    def put(self, df: DataFrame, compact: bool = False) -> DataFrame:
        """Upsert the rows of ``df``, which must have unique keys."""
        return self.merge(df.withColumn(REMOVED, F.lit(False)), compact)

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.merge(
            self._padded(keys_df.select(*self.keys)).withColumn(REMOVED, F.lit(True))
        )

    def merge(self, changes_df: DataFrame, compact: bool = False) -> DataFrame:
        """Atomically apply one change per key: a delete if ``removed`` is true, otherwise an upsert.

        Writes only the changes, unless ``compact`` is set, which rewrites the whole table.
        Returns the changes, read back from their change folder if one was written.
        """
        changes_df = changes_df.select(*self.schema.names, REMOVED)
        if not self.folders_in_use():
            self.rewrite(changes_df.where(~F.col(REMOVED)), sort=compact)
        elif compact:
            self.rewrite(apply_changes(self.read(), changes_df, self.keys))
        else:
            folder = files.unique_child_path(f"{self.path}/data", "changes")
            versioned_df = changes_df.withColumn(
                "version", F.lit(self.version).cast("bigint")
            )
            compressed_parquet_writer(versioned_df).parquet(folder)
            self._state.save(changes=[*self._state["changes"], folder])
            return self._changes([folder])
        return changes_df

    def rewrite(self, df: DataFrame, sort: bool = True) -> None:
        """Overwrite the table with ``df``, as sorted files with non-overlapping key ranges.

        Disabling ``sort`` avoids the shuffle, but key ranges may then overlap.
        """
        folder = files.unique_child_path(f"{self.path}/data", "base")
        df = df.select(*self.schema.names)
        if sort:
            df = df.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
        self._write_base(df, folder)
        self._state.save(base=folder, changes=[])

    def compact(self) -> None:
        """Merge all pending changes into a new base."""
        self.rewrite(self.read())

    def _merged(
        self,
        base_df: DataFrame,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        df = row_filter(base_df.select(*self.schema.names))
        folders = self._state["changes"]
        return (
            apply_changes(df, self._changes(folders, row_filter), self.keys)
            if folders
            else df
        )

    def _base(self) -> DataFrame:
        """Read the base rows, including any partition columns."""
        base_path = self._state["base"]
        if not base_path:
            return self._padded(self.spark.range(0).select()).limit(0)
        is_external = not self._owns_base()
        return self.spark.read.schema(self.schema).parquet(
            base_path, recursiveFileLookup=is_external
        )

    def _owns_base(self) -> bool:
        return (self._state["base"] or "").startswith(f"{self.path}/")

    def _changes(
        self,
        folders: list[str],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the latest change for each key from the given folders."""
        schema = f"{self._state['schema']}, {REMOVED} boolean, version bigint"
        changes_df = row_filter(self.spark.read.schema(schema).parquet(*folders))
        if len(folders) > 1:
            changes_df = first_per_key(changes_df, self.keys, F.desc("version"))
        return changes_df.drop("version")

    def _write_base(self, df: DataFrame, folder: str) -> None:
        compressed_parquet_writer(df).parquet(folder)

    def _padded(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df`` as nulls."""
        missing = [field for field in self.schema if field.name not in df.columns]
        return df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing}
        )


def _union_layers(layers: list[DataFrame]) -> DataFrame:
    numbered_layers = (
        df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layers)
    )
    return reduce(DataFrame.union, numbered_layers)


def _state_file(spark: SparkSession, path: str) -> files.StateFile:
    return files.StateFile(spark, f"{path}/versions")

"""Shared setup for dry runs: input tables, fixed timestamps and a scratch directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from specimill import files
from specimill.model import DEFAULT_MODULUS, LoadStamp
from specimill.scratch import new_scratch_path
from specimill.sources.pairs import read_pairs
from specimill.sources.quarantine import Quarantine
from specimill.sources.stores import ObjectStore, SearchIndex
from specimill.sources.tables import read_table, table_path, repartition_small_input

# Dry runs use fixed timestamps so that runs over the same tables are comparable:
# 2022-01-28 13:13:48.829 UTC for loads, and 2022-03-01 for post-load operations.
INITIAL_LOAD_STAMP = LoadStamp(time_ms=1643375628829, txn_id=1643375628829011)
LATER_LOAD_STAMP = LoadStamp(time_ms=1646092800000, txn_id=1646092800000000)

MODULUS = DEFAULT_MODULUS


class Workspace:
    """Access to the input tables in ``data_dir`` and a new scratch directory for output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.database = spark, f"{data_dir}/"

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.database, name)

    def scan(self, name: str) -> DataFrame:
        """Read an input table, repartitioning it if small to parallelize per-row parsing."""
        return repartition_small_input(self.table(name))

    def table_path(self, name: str) -> str:
        """Return the path of an input table."""
        return table_path(self.database, name)

    def pairs(self) -> DataFrame:
        """Read the staged pairs from the input directory."""
        return read_pairs(self.spark, self.table_path("object_pairs"))

    def path(self, name: str) -> str:
        """Return a path under this run's scratch directory."""
        return f"{self._folder}/{name}"

    def config(self, **settings: object) -> str:
        """Write a job's JSON configuration, and return its path."""
        files.write_json(self.spark, self.path("config.json"), settings)
        return self.path("config.json")

    @cached_property
    def _folder(self) -> str:
        return new_scratch_path(self.spark, "trial")

    @cached_property
    def quarantine(self) -> Quarantine:
        """The quarantine for this run's rejected rows."""
        return Quarantine(self.path("quarantine"))

    @property
    def store(self) -> ObjectStore:
        """A writable store seeded from the input ``object_store``, including all writes so far."""
        path = self.path("store")
        seed_path = self.table_path("object_store")
        if ObjectStore.exists(self.spark, path):
            return ObjectStore(self.spark, path)
        return ObjectStore.create(self.spark, path, MODULUS, initial_rows=seed_path)

    @property
    def index(self) -> SearchIndex:
        """A writable index seeded from the input ``search_index``, including all writes so far."""
        path = self.path("index")
        seed_path = self.table_path("search_index")
        if SearchIndex.exists(self.spark, path):
            return SearchIndex(self.spark, path)
        return SearchIndex.create(self.spark, path, initial_rows=seed_path)

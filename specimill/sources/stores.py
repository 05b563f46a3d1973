"""The object store and the search index."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.functions import keys
from specimill.model import DEFAULT_MODULUS
from specimill.sources.keyed_table import KeyedTable
from specimill.sources.tables import SCHEMAS, compressed_parquet_writer


class ObjectStore(KeyedTable):
    """``object_json`` keyed by salted ``row_key``. Base files are sorted and partitioned by region."""

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        modulus: int = DEFAULT_MODULUS,
        initial_rows: str | None = None,
        replace: bool = False,
    ) -> Self:
        """Create a store with ``modulus`` salt buckets; see ``KeyedTable.define``."""
        schema = SCHEMAS["object_store"]
        modulus = keys.check_modulus(modulus)
        return cls.define(
            spark, path, schema, ["row_key"], initial_rows, replace, modulus=modulus
        )

    @property
    def modulus(self) -> int:
        """The number of salt buckets. All readers and writers of the store must use the same value."""
        return self.properties["modulus"]

    def get(self, object_id: str) -> DataFrame:
        """Return the row for ``object_id``, if any, pruning the base scan to its region partition."""
        key = keys.row_key(F.lit(object_id), self.modulus)
        row_key, region = (
            self.spark.range(1).select(key, keys.region_of(key, self.modulus)).first()
        )
        base_df = self._base()
        if "region" in base_df.columns:
            base_df = base_df.where(F.col("region") == region)
        matched_df = self._merged(
            base_df, lambda df: df.where(F.col("row_key") == row_key)
        )
        return matched_df.where(F.isnotnull("object_json"))

    def _write_base(self, df: DataFrame, folder: str) -> None:
        with_region_df = df.withColumn(
            "region", keys.region_of(df.row_key, self.modulus)
        )
        writer = compressed_parquet_writer(
            with_region_df.sortWithinPartitions("region", "row_key")
        )
        writer.partitionBy("region").parquet(folder)


class SearchIndex(KeyedTable):
    """``doc_json`` keyed by ``doc_id``."""

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        initial_rows: str | None = None,
        replace: bool = False,
    ) -> Self:
        """Create an index; see ``KeyedTable.define``."""
        return cls.define(
            spark, path, SCHEMAS["search_index"], ["doc_id"], initial_rows, replace
        )

    @property
    def nested(self) -> bool:
        """Whether documents also include content from arrays and nested objects.

        Every job that builds or compares documents for this index uses this setting.
        """
        return self.properties.get("nested", False)

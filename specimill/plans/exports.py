"""Export stored objects for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specimill.functions.columns import backticked, replace_line_breaks
from specimill.model import DATASET_FIELD, OCCURRENCE_TYPE
from specimill.operators import lookups
from specimill.operators.grouping import broadcast_if_small
from specimill.operators.parsing import content_field
from specimill.operators.typed_table import build_specimen_table
from specimill.sources.archive_files import write_archives
from specimill.sources.stores import ObjectStore
from specimill.sources.tables import SCHEMAS, repartition_small_input

PUBLIC_PRINCIPAL = "public"
SPECIMEN_TABLE = "specimens"
ARCHIVE_TERMS = ("scientificName", "catalogNumber", "recordedBy", "eventDate")


def export_public(store: ObjectStore, type_schemas: DataFrame, target: str) -> None:
    """Write the valid objects of publicly readable types as JSON Lines, partitioned by type."""
    public_types = type_schemas.where(
        F.array_contains("default_acl_read", PUBLIC_PRINCIPAL)
    )
    object_type = F.col("object.type")
    (
        lookups.get_valid_objects(
            repartition_small_input(store.read()), store.modulus, "type"
        )
        .join(
            broadcast_if_small(public_types),
            object_type == F.col("type_name"),
            "left_semi",
        )
        .select(
            F.url_encode(object_type).alias("type"),
            replace_line_breaks(F.col("object_json")),
        )
        .write.partitionBy("type")
        .text(target, lineSep="\n")
    )


def export_archives(
    store: ObjectStore, target: str, terms: Sequence[str] = ARCHIVE_TERMS
) -> None:
    """Write the valid occurrence objects as one re-importable archive per dataset.

    Each record has the object id as its row id, then the dataset key and the fields in ``terms``.
    """
    columns = list(dict.fromkeys([DATASET_FIELD, *terms]))
    fields = F.struct(*(content_field(name).alias(name) for name in columns))
    details = {"fields": F.when(F.col("object.type") == OCCURRENCE_TYPE, fields)}
    records = (
        lookups.get_valid_object_details(
            store, store.modulus, "type", "content", **details
        )
        .select(F.col("id").alias("row_id"), F.inline(F.array("fields")))
        .where(F.col(DATASET_FIELD) != "")
    )
    write_archives(records, target, DATASET_FIELD, OCCURRENCE_TYPE, columns)


def publish_table(
    store: ObjectStore,
    database: str,
    table: str = SPECIMEN_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Write the stored specimens to a new typed catalog table and return it.

    The database is created if it does not exist, in the warehouse or at ``location``.
    """
    spark = store.spark
    qualified_name = f"{backticked(database)}.{backticked(table)}"
    location_clause = "" if location is None else " LOCATION {location}"
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER({database})" + location_clause
    spark.sql(statement, database=backticked(database), location=location)
    rows = build_specimen_table(
        store, store.modulus, StructType.fromDDL(SCHEMAS["occurrences"])
    )
    rows.write.format("parquet").mode("errorifexists").saveAsTable(qualified_name)
    return spark.table(qualified_name)

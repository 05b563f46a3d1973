"""Sandboxed runs of the delimited archive imports and the store exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill import commands
from specimill.model import DATASET_FIELD, MEDIA_FIELD, NAME_FIELD, OCCURRENCE_TYPE
from specimill.operators import archives, taxonomy
from specimill.operators.parsing import with_parsed_object
from specimill.plans import exports, imports
from specimill.queries.workspace import Workspace
from specimill.sources.archive_files import read_archives


def import_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a minimal object for each archive core record and return each record's outcome."""
    workspace = Workspace(spark, data_dir)
    config = workspace.config(
        archives=workspace.database,
        layout="tables",
        store=workspace.store.path,
        object_type=OCCURRENCE_TYPE,
        quarantine=workspace.quarantine.folder,
    )
    return commands.import_archives(spark, config=config).select(
        "archive_id",
        "line_no",
        "id",
        "scientific_name",
        "outcome",
        "row_key",
        "message",
    )


def import_archives_with_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an object from each core record and its media records. Returns one row per object."""
    workspace = Workspace(spark, data_dir)
    objects = imports.build_objects_with_media(
        workspace.table("archives"),
        workspace.table("archive_lines"),
        workspace.path("objects"),
        workspace.quarantine,
    )
    return objects.select(
        "archive_id",
        "line_no",
        "id",
        "scientific_name",
        "media_count",
        "first_identifier",
        MEDIA_FIELD,
    )


def match_archive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archive record's scientific name to a taxon key in the source table."""
    workspace = Workspace(spark, data_dir)
    records = archives.core_records(
        workspace.table("archives"), workspace.scan("archive_lines")
    )
    names = archives.with_identity(records).select(
        "archive_id", "line_no", "scientific_name"
    )
    return taxonomy.match_names(names.dropna(), workspace.table("occurrences"))


def export_dataset_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one archive per dataset and return the records read back from those archives."""
    workspace = Workspace(spark, data_dir)
    exports.export_archives(workspace.store, workspace.path("archives"))
    return archives.core_records(
        *read_archives(spark, workspace.path("archives"))
    ).select(
        archives.term_value(DATASET_FIELD).alias("dataset_key"),
        "row_id",
        archives.term_value(NAME_FIELD).alias("scientific_name"),
        archives.term_value("catalogNumber").alias("catalog_number"),
        archives.term_value("recordedBy").alias("recorded_by"),
        archives.term_value("eventDate").alias("event_date"),
    )


def export_public_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export publicly readable objects as JSON Lines and return one row per exported line."""
    workspace = Workspace(spark, data_dir)
    exports.export_public(
        workspace.store, workspace.table("type_schemas"), workspace.path("public")
    )
    lines = spark.read.text(
        workspace.path("public"), lineSep="\n", recursiveFileLookup=True
    )
    return with_parsed_object(lines, "value", "type").select(
        "object.id",
        F.col("object.type").alias("object_type"),
        F.col("value").alias("object_json"),
    )


def publish_specimen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored specimens as a typed table in a new database and return its rows."""
    workspace = Workspace(spark, data_dir)
    database = f"specimill_trial_{uuid.uuid4().hex}"
    location = workspace.path("database")
    store_path = workspace.store.path
    return commands.publish_table(
        spark, store=store_path, database=database, location=location
    )

"""Queries for the content, search fields and media that a load derives from current specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimill.operators import media, pairing, specimens
from specimill.queries.workspace import LATER_LOAD_STAMP, INITIAL_LOAD_STAMP, Workspace


def _read_current_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return specimens.current_specimens(Workspace(spark, data_dir).table("occurrences"))


def specimen_content_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-null content field of each current specimen.

    Fields are reported after selection, renaming and date formatting.
    """
    return pairing.content_fields(
        specimens.with_content(_read_current_specimens(spark, data_dir))
    )


def specimen_search_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per value in each current specimen's search document."""
    objects = specimens.build_specimen_objects(
        _read_current_specimens(spark, data_dir), INITIAL_LOAD_STAMP
    )
    return pairing.explode_search_fields(objects, LATER_LOAD_STAMP.time_ms)


def specimen_media_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per image or recording of each current specimen."""
    return media.explode_media_items(Workspace(spark, data_dir).table("occurrences"))


def flatten_nested_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each current specimen's document from structured content (media, issues and a flag).

    Arrays and nested objects are flattened to fields like ``/media/_/license`` and ``/issues/_``.
    """
    pairs = media.structured_pairs(
        _read_current_specimens(spark, data_dir), INITIAL_LOAD_STAMP
    )
    return pairs.select("id", "es").toDF("doc_id", "doc_json")

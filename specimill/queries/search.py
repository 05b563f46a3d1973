"""Queries that run the saved searches against the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimill.operators import search
from specimill.queries.workspace import Workspace


def search_field_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of hits for each saved field search."""
    workspace = Workspace(spark, data_dir)
    return search.field_pages(
        workspace.table("saved_searches"), workspace.scan("search_index")
    )


def search_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits by facet value for each saved field search."""
    workspace = Workspace(spark, data_dir)
    return search.facet_counts(
        workspace.table("saved_searches"), workspace.scan("search_index")
    )


def search_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant documents for each saved free-text search."""
    workspace = Workspace(spark, data_dir)
    return search.rank_free_text_hits(
        workspace.table("saved_searches"), workspace.scan("search_index")
    )

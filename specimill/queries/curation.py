"""Data quality queries to run on the source table before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimill.operators import duplicates, taxonomy
from specimill.plans import training
from specimill.queries.workspace import Workspace


def duplicate_specimen_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a cluster of records that describe the same physical specimen."""
    return duplicates.cluster_specimens(Workspace(spark, data_dir).table("occurrences"))


def resolve_accepted_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each taxon to its final accepted taxon so specimens are searchable under one name."""
    return taxonomy.resolve_synonym_chains(
        Workspace(spark, data_dir).table("occurrences")
    )


def learn_kingdom_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the kingdom classifier. Returns each name's actual and predicted kingdom."""
    workspace = Workspace(spark, data_dir)
    return training.train_kingdom_classifier(
        workspace.table("occurrences"), workspace.path("kingdom_model")
    )

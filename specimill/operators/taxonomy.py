"""Resolve synonym chains and match scientific names to taxon keys using the occurrence table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.operators import graphs, specimens
from specimill.scratch import materialize


def resolve_synonym_chains(occurrences: DataFrame) -> DataFrame:
    """Return each taxon's ``records`` count and its synonym chain's ``final_key`` and ``hops``.

    A taxon points to the latest non-null accepted key among its current rows, with ties broken by
    smallest key. If its chain reaches a cycle, ``final_key`` is null and ``looped`` is true.
    """
    accepted_key = F.col("acceptedtaxonkey")
    latest_then_smallest = F.struct("lastinterpreted", F.bitwise_not(accepted_key))
    taxa = materialize(
        specimens.current_rows(occurrences)
        .where(F.isnotnull("taxonkey"))
        .groupBy(F.col("taxonkey").alias("node"))
        .agg(
            F.count("*").alias("records"),
            F.max_by(
                accepted_key, F.when(accepted_key.isNotNull(), latest_then_smallest)
            ).alias("target"),
        )
    )
    return taxa.join(graphs.resolve_pointer_chains(taxa), "node").select(
        F.col("node").alias("taxonkey"),
        "records",
        F.col("final").alias("final_key"),
        F.col("hops").cast("int"),
        F.isnull("final").alias("looped"),
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name, collapse repeated spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(name), " {2,}", " "))


def match_names(names: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add the number of ``candidates`` and the best ``taxonkey`` for each ``scientific_name``.

    Candidates are the taxa of current rows with the same normalized name. The best match is the
    one with the most such rows, with ties broken by smallest key.
    """
    candidate_counts = (
        specimens.current_rows(occurrences)
        .where(F.isnotnull("taxonkey"))
        .groupBy(normalize_name(F.col("scientificname")).alias("name"), "taxonkey")
        .count()
        .where(F.col("name") != "")
    )
    best_matches = candidate_counts.groupBy("name").agg(
        F.count("*").alias("candidates"),
        F.min_by("taxonkey", F.struct(-F.col("count"), "taxonkey")).alias("taxonkey"),
    )
    return (
        names.withColumn("name", normalize_name(F.col("scientific_name")))
        .join(materialize(best_matches), "name", "left")
        .fillna(0, "candidates")
        .drop("name")
    )

"""Find duplicate records of the same physical specimen by linking on shared identifier labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill.operators import graphs, specimens
from specimill.scratch import materialize


def extract_record_labels(df: DataFrame) -> DataFrame:
    """Return ``recordid`` and ``labels``: occurrence id, other catalogue numbers, catalogue triple.

    Labels are lowercased and trimmed for comparison. Those without a digit are dropped, as they
    are placeholders such as ``s.n.`` that would link unrelated records.
    """
    parts = [
        "institutioncode",
        F.lit(":"),
        "collectioncode",
        F.lit(":"),
        "catalognumber",
    ]
    triple = F.when(F.col("catalognumber").rlike("[0-9]"), F.concat(*parts))
    other_numbers = F.split(F.coalesce("othercatalognumbers", F.lit("")), r"\|")
    valid_labels = F.filter(
        F.concat(F.array("occurrenceid", triple), other_numbers),
        lambda label: label.rlike("[0-9]"),
    )
    labels = F.transform(valid_labels, lambda label: F.trim(F.lower(label)))
    return df.select("recordid", labels.alias("labels"))


def cluster_specimens(occurrences: DataFrame) -> DataFrame:
    """Assign each record a ``cluster_id`` (its cluster's smallest record id) and ``cluster_size``.

    Records that share a label are linked only to the smallest record id among them, so the edge
    count per label is linear rather than quadratic.
    """
    records = materialize(extract_record_labels(specimens.current_rows(occurrences)))
    record_labels = records.select("recordid", F.explode("labels").alias("label"))
    shared_labels = materialize(
        record_labels.groupBy("label")
        .agg(F.min("recordid").alias("anchor"), F.max("recordid").alias("last"))
        .where("anchor < last")
        .drop("last")
    )
    edges = (
        record_labels.join(shared_labels, "label")
        .select("anchor", "recordid")
        .toDF("left", "right")
    )
    members = graphs.connected_components(edges).withColumnRenamed("node", "recordid")
    clusters = materialize(
        members.groupBy("component").agg(
            F.min("recordid").alias("smallest"), F.count("*").alias("size")
        )
    )
    return records.join(members.join(clusters, "component"), "recordid", "left").select(
        "recordid",
        F.coalesce("smallest", "recordid").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )

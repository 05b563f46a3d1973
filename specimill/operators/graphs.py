"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to scratch, and both sides of every join are materialized tables,
so Spark can broadcast inputs that have become small and split skewed partitions of high-degree
nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``left``-``right`` edges to a ``component``, identified by a member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the lowest-priority node among itself and its neighbours, which shrinks any graph by
    a constant fraction. Priorities are hashes, so task retries are deterministic.
    """
    contractions: list[DataFrame] = []
    edges = materialize(edges.where("left != right"))
    while not edges.isEmpty():
        contractions.append(
            materialize(_choose_representatives(edges, seed=len(contractions)))
        )
        edges = materialize(_contract(edges, contractions[-1]))

    components = edges.toDF("node", "component")
    for leaders in reversed(contractions):
        leader_components = components.withColumnRenamed("node", "leader")
        components = materialize(
            leaders.join(leader_components, "leader", "left").select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("holder"),
        )
        for endpoint in ("left", "right")
    ]
    return (
        edges.withColumn("best", F.least(*priorities))
        .select("best", F.explode(F.array("left", "right")).alias("node"))
        .groupBy("node")
        .agg(F.min_by("best.holder", "best.lot").alias("leader"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    mapped_edges = edges.join(leaders.toDF("left", "first"), "left").join(
        leaders.toDF("right", "second"), "right"
    )
    return (
        mapped_edges.where("first != second")
        .selectExpr("least(first, second) AS left", "greatest(first, second) AS right")
        .distinct()
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``target`` pointers, returning each ``node``, its ``final`` node and the ``hops``.

    A chain ends at a node that points to itself, points to null, or has no row. If a chain enters
    a cycle, ``final`` and ``hops`` are null.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved chains.
    Terminating chains exist at every length up to the longest, so once an iteration resolves none,
    all remaining chains lead to cycles.
    """
    is_terminal = F.isnull("target") | (F.col("target") == F.col("node"))
    chains = materialize(
        pointers.select(
            "node",
            F.coalesce("target", "node").alias("reached"),
            (~is_terminal).cast("bigint").alias("hops"),
            is_terminal.alias("finished"),
        )
    )
    unresolved_count = chains.where("NOT finished").count()
    prev_count = None
    while unresolved_count not in (0, prev_count):
        successors = chains.toDF("reached", "further", "more_hops", "ends")
        extended_chains = (
            chains.where("NOT finished")
            .join(successors, "reached", "left")
            .selectExpr(
                "node",
                "coalesce(further, reached) AS reached",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(ends, true) AS finished",
            )
        )
        chains = materialize(chains.where("finished").unionByName(extended_chains))
        unresolved_count, prev_count = (
            chains.where("NOT finished").count(),
            unresolved_count,
        )
    return chains.selectExpr(
        "node",
        "if(finished, reached, NULL) AS final",
        "if(finished, hops, NULL) AS hops",
    )

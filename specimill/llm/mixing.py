"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within each source, a cumulative sum of expected copies, starting at a random offset, assigns every
document an interval. A document is sampled once per integer in its interval, so its copy count is
the expected value rounded down or up. Documents are ordered by size, which keeps the gap between
a source's sampled and target word counts within the size of its longest document.

Sources stay in DataFrames throughout, so high-cardinality sources such as web hosts are supported.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimill.functions.columns import backticked
from specimill.llm.texts import WORD_PATTERN
from specimill.operators.grouping import (
    broadcast_if_small,
    with_ordered_blocks,
    rank_within_group,
)
from specimill.scratch import materialize

# Expected copies are fixed-point integers, so their sums do not depend on summation order.
_UNITS_PER_COPY = 10**9

type Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name. Unlisted and null sources get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        entries = [
            F.lit(x) for name, weight in weights.items() for x in (name, float(weight))
        ]
        mapped_weight = F.create_map(*entries).cast("map<string,double>")[
            F.col("source")
        ]
        return sources.withColumn(
            "weight", F.coalesce(mapped_weight, F.lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_within_group(
            sources.withColumn("all", F.lit(0)), "all", F.asc_nulls_last("source")
        )
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, F.lit([*map(float, weights)])[index].alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``share`` times the corpus word count, split across sources by weight.

    ``weighting`` adds a non-negative ``weight`` column to rows keyed by ``source``. Each source is
    capped at ``max_repeats`` times its size; any shortfall is redistributed to the rest by weight.
    """

    weighting: Weighting
    share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``source`` and ``text``.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` in
    words, and ``copies``. Null is treated as a regular source. Null, empty or blank text has size
    0 and no copies. Rows with the same id, source and size are sampled together, and each gets
    the same number of copies. The plan is deterministic for the given rows and seed.
    """
    explode_repeats = F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    plan = _sample_documents(docs, config).withColumn("row", explode_repeats)
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs``, each repeated by its copy count from ``plan_mix``."""
    sampled = _sample_documents(docs, config).where("copies > 0")
    sampled = materialize(
        sampled.select(F.struct("doc_id", "source", "size").alias("key"), "copies")
    )
    keyed_docs = docs.select(
        F.struct(*map(backticked, docs.columns)).alias("doc"),
        F.struct("doc_id", "source", _word_count().alias("size")).alias("key"),
    )
    copies = F.inline(F.array_repeat("doc", F.col("copies").cast("int")))
    return keyed_docs.join(broadcast_if_small(sampled), "key").select(copies)


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute copy counts from per-block cumulative sums, offset by the source's earlier blocks."""
    doc_sizes = materialize(
        docs.groupBy("doc_id", "source", _word_count().alias("size")).agg(
            F.count("*").alias("repeats")
        )
    )
    sort_keys = ["size", F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id"]
    blocks = with_ordered_blocks(doc_sizes, "source", *sort_keys)
    block_stats = blocks.groupBy("source", "block").agg(
        F.count_if(F.col("size") > 0).alias("documents"),
        F.sum(F.col("size") * F.col("repeats")).alias("words"),
    )
    block_stats = materialize(block_stats)
    sources = block_stats.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = _with_source_targets(materialize(config.weighting(sources)), config)

    rate = F.least(F.try_divide("target", "source_size"), F.lit(config.max_repeats))
    offset = F.pmod(F.xxhash64(F.lit(config.seed), "source"), _UNITS_PER_COPY)
    running_count = F.sum("documents").over(
        Window.partitionBy("source").orderBy("block")
    )
    preceding_count = (running_count - F.col("documents")) % _UNITS_PER_COPY
    block_offsets = (
        block_stats.join(
            targets.withColumnRenamed("source", "name"), F.expr("source <=> name")
        )
        .withColumn("step", F.round(rate * _UNITS_PER_COPY).cast("long"))
        .withColumn(
            "start", (offset + preceding_count * (F.col("step") % _UNITS_PER_COPY))
        )
        .selectExpr(
            "struct(source, block) AS stretch", "source_size", "target", "step", "start"
        )
    )

    expected = F.when(F.col("size") > 0, F.col("step")).otherwise(0)
    end = F.col("start") + F.sum(expected).over(
        Window.partitionBy("stretch").orderBy(*sort_keys)
    )
    copies = F.expr(
        f"end div {_UNITS_PER_COPY} - (end - expected) div {_UNITS_PER_COPY}"
    )
    return (
        blocks.withColumn("stretch", F.struct("source", "block"))
        .join(block_offsets, "stretch")
        .withColumns({"expected": expected, "end": end})
        .withColumn("copies", copies)
    )


def _with_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no new source hits its cap."""
    cap = F.col("source_size") * float(config.max_repeats)
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_rate = (
            (total_words * config.share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", F.least(weight * rate, cap))
        rate = next_rate

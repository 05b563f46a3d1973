"""Blockwise verification of candidate set pairs.

When two groups of sets are close to the similarity threshold, no filter can prune their pairs. Such
sets have few distinct tokens, so all intersection sizes between two blocks come from one small
matrix product. Pairs are never materialized as rows: each block pair emits either per-set link
counts or the minimal set of links that preserves connectivity.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from specimill.operators.grouping import broadcast_if_small
from specimill.scratch import materialize

_TOKENS_PER_BLOCK = 500_000
# Fixed per-set overhead, measured in tokens. Limits a block to about 2000 sets.
_TOKENS_PER_SET = 250
# For parallelism, a bucket is split into several blocks even if it would fit in one.
_BLOCKS_TO_SPREAD, _LEAST_SETS_PER_BLOCK = 16, 48
_COLUMNS_AT_ONCE = 2048
_SET_COLUMNS = ("set_id", "component", "size", "shared")


def find_links_in_buckets(
    probes: DataFrame, targets: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return (``left``, ``right``) links connecting each probe to all similar targets in its bucket.

    ``probes`` and ``targets`` have ``crowd`` (the bucket key) and ``set_id``. ``sets`` provides each
    set's ``size``, ``shared`` tokens and current ``component``. Links are between those components.
    """

    def build_links(
        is_similar: np.ndarray, left: pa.Table, right: pa.Table
    ) -> pa.Table:
        return _spanning_links(
            is_similar, *(block["component"].to_numpy() for block in (left, right))
        )

    sets = sets.select(*_SET_COLUMNS)
    return _compare_blocks(
        probes, targets, sets, threshold_pct, build_links, "left long, right long"
    )


def count_links_within_components(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each ``set_id`` with ``links``, the total ``copies`` of other sets similar to it."""

    def count_links(
        is_similar: np.ndarray, left: pa.Table, right: pa.Table
    ) -> pa.Table:
        is_different = np.not_equal.outer(
            left["set_id"].to_numpy(), right["set_id"].to_numpy()
        )
        link_counts = (is_similar & is_different) @ right["copies"].to_numpy()
        return pa.table({"set_id": left["set_id"], "links": link_counts})

    buckets = sets.selectExpr("component AS crowd", "set_id")
    sets = sets.select(*_SET_COLUMNS, "copies")
    partial_counts = _compare_blocks(
        buckets, buckets, sets, threshold_pct, count_links, "set_id long, links long"
    )
    return partial_counts.groupBy("set_id").agg(F.sum("links").alias("links"))


def _compare_blocks(
    probes: DataFrame,
    targets: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    summarize: Callable[[np.ndarray, pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to each block pair in a bucket and its Boolean similarity matrix."""
    sides = probes.select("crowd", "set_id", F.lit("row").alias("side")).union(
        targets.select("crowd", "set_id", F.lit("column"))
    )
    sides = broadcast_if_small(materialize(sides.distinct()))
    members = materialize(sets.join(sides, "set_id"))

    def count_blocks(side: str) -> Column:
        set_cost = F.when(F.col("side") == side, F.size("shared") + _TOKENS_PER_SET)
        min_blocks = F.least(
            F.count(set_cost) / _LEAST_SETS_PER_BLOCK, F.lit(_BLOCKS_TO_SPREAD)
        )
        return F.ceil(
            F.greatest(F.sum(set_cost) / _TOKENS_PER_BLOCK, min_blocks, F.lit(1))
        ).alias(side)

    grid_sizes = materialize(
        members.groupBy("crowd").agg(count_blocks("row"), count_blocks("column"))
    )
    grid_members = members.join(broadcast_if_small(grid_sizes), "crowd")

    def group_by_cell(side: str, other_side: str) -> GroupedData:
        """Group one side by grid cell, re-aliasing its columns to avoid self-join ambiguity."""
        return (
            grid_members.where(F.col("side") == side)
            .toDF(*grid_members.columns)
            .withColumn(side, F.pmod(F.xxhash64("set_id"), F.col(side)))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .groupBy("crowd", "row", "column")
        )

    def verify_block_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        sizes = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
        is_similar = (100 + threshold_pct) * _intersection_sizes(
            left["shared"], right["shared"]
        ) >= threshold_pct * sizes
        return summarize(is_similar, left, right)

    block_pairs = group_by_cell("row", "column").cogroup(group_by_cell("column", "row"))
    return block_pairs.applyInArrow(verify_block_pair, schema)


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    tokens = [pc.list_flatten(sets).to_numpy() for sets in (left, right)]
    set_indices = [pc.list_parent_indices(sets).to_numpy() for sets in (left, right)]
    common_tokens = np.intersect1d(*tokens)

    def build_incidence_matrix(
        side: int, set_count: int, columns: np.ndarray
    ) -> np.ndarray:
        mask = np.isin(tokens[side], columns)
        matrix = np.zeros((set_count, len(columns)), np.float32)
        matrix[
            set_indices[side][mask], np.searchsorted(columns, tokens[side][mask])
        ] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common_tokens), _COLUMNS_AT_ONCE):
        columns = common_tokens[start : start + _COLUMNS_AT_ONCE]
        overlaps += (
            build_incidence_matrix(0, len(left), columns)
            @ build_incidence_matrix(1, len(right), columns).T
        )
    return overlaps


def _spanning_links(
    is_similar: np.ndarray, row_components: np.ndarray, column_components: np.ndarray
) -> pa.Table:
    components = np.append(row_components, column_components)
    labels = components.copy()
    for row in np.flatnonzero(is_similar.any(axis=1)):
        neighbor_labels = labels[len(row_components) :][is_similar[row]]
        labels[np.isin(labels, neighbor_labels)] = labels[row]
    left, right = np.unique(
        np.stack([components, labels])[:, components != labels], axis=1
    )
    return pa.table({"left": left, "right": right})

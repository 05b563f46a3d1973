"""Approximate nearest neighbours by query-aware LSH collision counting (Huang et al., 2015).

Each shard of vectors is projected onto random lines, each stored as a sorted array. A vector
*collides* with a query on a line if it falls in a window around the query's projection. Nearby
vectors collide on many lines, and those reaching a threshold are verified by exact distance.
The windows widen with the search radius over the same arrays (virtual rehashing), which avoids
rehashing with wider buckets. A search stops once it has verified enough vectors within its radius.

Every query block is searched against every shard. Both are hash-partitioned by id and bounded in
size, so duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from specimill.shipping import ship_package

# Window half-width as a multiple of the radius. Collisions separate distances best near this value.
_HALF_WINDOW = 1.5
_LEAST_GROWTH, _MOST_GROWTH = 1.1, 8.0
_QUERY_BATCH_SIZE = 256
_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Search settings. More ``lines`` mean fewer candidates to verify for the same ``recall``.

    ``recall`` is the approximate minimum probability of finding each true neighbour, on any data.
    """

    lines: int = 96
    recall: float = 0.97
    shard_rows: int = 16_384
    block_queries: int = 2_048
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The collision count a vector exactly at the radius reaches with probability ``recall``."""
        prob = math.erf(_HALF_WINDOW / math.sqrt(2))
        distribution = NormalDist(
            self.lines * prob, math.sqrt(self.lines * prob * (1 - prob))
        )
        return max(1, math.floor(distribution.inv_cdf(1 - self.recall)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the double-precision Euclidean distance. Ties go to the smaller id.
    Candidates are all vectors with the query's dimension and a different id; if there are fewer
    than ``k``, all are returned.

    Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or
    non-finite value. Duplicate rows are separate candidates; queries with the same id share one
    result list.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct()
    num_shards = vectors.count() // search.shard_rows + 1
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        queries.count() // search.block_queries + 1, -(-parallelism // num_shards)
    )

    def group_by_cell(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(
                bucket_col, F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int")
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .withColumn("length", F.size("embedding"))
            .groupBy("shard", "block", "length")
        )

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOURS_SCHEMA.empty_table()
        index = _ProjectionIndex(*_as_arrays(shard), search)
        batches = [
            block.slice(offset, _QUERY_BATCH_SIZE)
            for offset in range(0, len(block), _QUERY_BATCH_SIZE)
        ]
        return pa.concat_tables(
            index.nearest(*_as_arrays(batch), k) for batch in batches
        )

    candidates = (
        group_by_cell(vectors, "shard", num_shards, "block", num_blocks)
        .cogroup(group_by_cell(queries, "block", num_blocks, "shard", num_shards))
        .applyInArrow(search_cell, from_arrow_schema(_NEIGHBOURS_SCHEMA))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return (F.abs(value) < math.inf).eqNullSafe(True)

    typed = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    return typed.where(F.isnotnull("vec_id") & is_valid)


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    points = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
    return table["vec_id"].to_numpy(), points


class _ProjectionIndex:
    """An index over one shard, holding each line's sorted projections and their row indices."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, search: CollisionSearchConfig
    ):
        self._ids = ids
        self._points = points
        self._threshold = search.threshold
        rng = np.random.default_rng(search.seed)
        self._directions = rng.standard_normal((search.lines, points.shape[1]))
        projections = self._directions @ points.T
        self._rows = np.argsort(projections, axis=1)
        self._values = np.take_along_axis(projections, self._rows, axis=1)

    def nearest(self, ids: np.ndarray, points: np.ndarray, k: int) -> pa.Table:
        """Return each query's approximate top ``k``, widening all active windows on each pass."""
        centres = self._directions @ points.T
        states = [
            _QuerySearchState(self._ids, self._points, *query, k)
            for query in zip(ids, points)
        ]
        radii = self._first_radii(centres)
        starts = self._places(centres, "left")
        ends = starts.copy()
        rows = self._rows.ravel()
        while len(active := np.flatnonzero(radii)):
            half_widths = _HALF_WINDOW * radii[active]
            new_starts = self._places(centres[:, active] - half_widths, "left")
            new_ends = self._places(centres[:, active] + half_widths, "right")
            for query, start, end in zip(active, new_starts, new_ends, strict=True):
                lows, highs = np.append(start, ends[query]), np.append(
                    starts[query], end
                )
                new_rows = [
                    rows[low:high] for low, high in zip(lows.tolist(), highs.tolist())
                ]
                starts[query], ends[query] = start, end
                radii[query] = states[query].advance(
                    new_rows, radii[query], self._threshold
                )
        return pa.concat_tables(state.result() for state in states)

    def _places(self, bounds: np.ndarray, side: str) -> np.ndarray:
        """Return each bound's insertion index in the flattened projections, by query and line."""
        positions = [
            line.searchsorted(line_bounds, side)
            for line, line_bounds in zip(self._values, bounds)
        ]
        return np.stack(positions, axis=1) + np.arange(len(self._values)) * len(
            self._ids
        )

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        """Return initial radii: the median gap between projections, kept above rounding error."""
        gap = np.median(np.diff(self._values[0])) if len(self._ids) > 1 else 0.0
        return np.maximum(
            max(gap, np.finfo(float).tiny), 1e-9 * np.abs(centres).max(axis=0)
        )


class _QuerySearchState:
    """Tracks one query's collision counts and nearest verified neighbours within a shard."""

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        query_id: int,
        query: np.ndarray,
        k: int,
    ):
        self._ids = ids
        self._points = points
        self._query_id = query_id
        self._query = query
        self._unverified = ids != query_id
        self._wanted = min(k, int(self._unverified.sum()))
        self._collisions = np.zeros(len(ids), np.int32)
        self._nearest = np.empty(0, np.int64)
        self._distances = np.empty(0)

    def advance(
        self, new_rows: list[np.ndarray], radius: float, threshold: int
    ) -> float:
        """Process rows that just entered the windows. Return the next radius, or 0 if done."""
        self._collisions += np.bincount(
            np.concatenate(new_rows), minlength=len(self._ids)
        )
        # Projections of huge values overflow and make the windows useless, so verify every row.
        is_candidate = (self._collisions >= threshold) | (not math.isfinite(radius))
        self._verify(np.flatnonzero(self._unverified & is_candidate))
        if not self._unverified.any():
            return 0.0
        num_missing = self._wanted - len(self._nearest)
        kth_distance = math.inf if num_missing else self._distances[-1]
        if kth_distance <= radius:
            return 0.0
        # Collisions grow no faster than the radius, so a smaller factor would add no candidates.
        growth = threshold / max(
            1, self._collisions.max(initial=0, where=self._unverified)
        )
        return min(kth_distance, radius * min(max(growth, _LEAST_GROWTH), _MOST_GROWTH))

    def _verify(self, rows: np.ndarray) -> None:
        self._unverified[rows] = False
        new_distances = np.sqrt(np.square(self._points[rows] - self._query).sum(axis=1))
        ids = np.append(self._nearest, self._ids[rows])
        distances = np.append(self._distances, new_distances)
        top_k = np.lexsort((ids, distances))[: self._wanted]
        self._nearest, self._distances = ids[top_k], distances[top_k]

    def result(self) -> pa.Table:
        query_ids = np.full(len(self._nearest), self._query_id)
        return pa.table(
            [query_ids, self._nearest, self._distances], schema=_NEIGHBOURS_SCHEMA
        )

"""Compute 64-bit word shingle hashes and their document frequencies over distinct texts.

Distinct texts are hash-partitioned into *blocks* of a few megabytes, and shingle hashes are
range-partitioned into *buckets*. Each block sends one row of partial counts to each bucket and
receives one row of totals. This avoids shuffling a row per shingle, and a shingle shared by all
documents costs only one entry per block. Within a bucket, shingles are keyed by 32 bits. A
collision overestimates both shingles' frequencies equally in every block, which may slow down a
later step but cannot change its result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from specimill.llm.texts import to_list_array
from specimill.shipping import ship_package

# Odd multiplier with well-mixed bits, used to combine a sequence of hashes into one.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_TEXT_BYTES_PER_BLOCK = 3 * 2**20
_TEXT_BYTES_PER_BUCKET = 12 * 2**20


@dataclass(frozen=True)
class ShingleSet:
    """A text's distinct shingles and their frequencies, in global order (rarest first)."""

    text: bytes
    shingles: np.ndarray
    frequencies: np.ndarray


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Every text must contain a word. A text with fewer than ``width`` words yields a single shingle.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_trim_whitespace(texts)))
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    def hash_shingles(word_hashes: np.ndarray) -> np.ndarray:
        count = max(1, len(word_hashes) - width + 1)
        shingles = word_hashes[:count]
        for shift in range(1, min(width, len(word_hashes))):
            shingles = shingles * HASH_MULTIPLIER + word_hashes[shift : shift + count]
        shingles = np.sort(shingles)
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    return [
        hash_shingles(hashes[start:end])
        for start, end in pairwise(words.offsets.to_numpy())
    ]


def map_ordered_sets(
    texts: DataFrame,
    text_bytes: int,
    width: int,
    func: Callable[[int, list[ShingleSet]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with the id and shingle sets of each block of distinct ``text`` values.

    ``text_bytes`` is the total size of those values and determines the block and bucket counts.
    """
    ship_package(texts.sparkSession)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    block_count = parallelism + text_bytes // _TEXT_BYTES_PER_BLOCK
    bucket_count = parallelism + text_bytes // _TEXT_BYTES_PER_BUCKET

    def count_block_shingles(block: pa.Table) -> pa.Table:
        sets = shingle_hashes(_items(block["texts"]), width)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        buckets = ((shingles >> 32) * bucket_count >> 32).astype(np.int64)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(starts)),
                "bucket": buckets[starts],
                "keys": to_list_array(
                    np.split(shingles.astype(np.int32), starts[1:]), pa.int32()
                ),
                "counts": to_list_array(np.split(counts, starts[1:]), pa.int32()),
            }
        )

    def sort_and_map_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        block_texts = _items(block["texts"])
        sets = shingle_hashes(block_texts, width)
        _, inverse_indices = np.unique(np.concatenate(sets), return_inverse=True)
        frequencies = _items(totals.sort_by("bucket")["totals"]).to_numpy()[
            inverse_indices
        ]
        set_frequencies = np.split(
            frequencies, np.cumsum([len(hashes) for hashes in sets])[:-1]
        )
        ordered_sets = []
        for text, shingles, counts in zip(
            block_texts, sets, set_frequencies, strict=True
        ):
            order = np.argsort(counts, kind="stable")
            ordered_sets.append(
                ShingleSet(bytes(text.as_buffer()), shingles[order], counts[order])
            )
        return func(block["block"][0].as_py(), ordered_sets)

    blocks = (
        texts.groupBy(F.pmod(F.xxhash64("text"), block_count).alias("block"))
        .agg(F.collect_set("text").alias("texts"))
        .groupBy("block")
    )
    totals = (
        blocks.applyInArrow(
            count_block_shingles,
            "block long, bucket long, keys array<int>, counts array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(
            _sum_bucket_frequencies, "block long, bucket long, totals array<int>"
        )
    )
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(
        sort_and_map_block, schema
    )


def _sum_bucket_frequencies(rows: pa.Table) -> pa.Table:
    _, inverse_indices = np.unique(_items(rows["keys"]).to_numpy(), return_inverse=True)
    sums = np.bincount(inverse_indices, _items(rows["counts"]).to_numpy())
    totals = np.minimum(sums, np.iinfo(np.int32).max).astype(np.int32)[inverse_indices]
    offsets = np.cumsum(
        np.append(0, pc.list_value_length(rows["keys"])), dtype=np.int32
    )
    row_totals = pa.ListArray.from_arrays(offsets, totals)
    return rows.select(["block", "bucket"]).append_column("totals", row_totals)


def _items(lists: pa.ChunkedArray) -> pa.Array:
    return pc.list_flatten(lists).combine_chunks()

"""A Bloom filter over ids, stored as a table so that it never has to fit on one machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): an id hashes to one block and
sets one bit in each of the block's words. Building takes one aggregation, and probing takes one
join on the block.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 72 bytes per 32 ids gives a false positive rate of about 0.1%.
_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_IDS_PER_BLOCK = 32

BLOCK_SCHEMA = ", ".join(f"{name} bigint" for name in ["block", *_WORD_COLUMNS])


@dataclass(frozen=True)
class IdBloomFilter:
    """A Bloom filter of ``block_count`` blocks, storing only those with at least one bit set."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, ids_df: DataFrame, id_column: str, capacity: int) -> IdBloomFilter:
        """Build a filter over ``id_column``, sized for at most ``capacity`` values."""
        block_count = max(1, math.ceil(capacity / _IDS_PER_BLOCK))
        blocks_df = (
            _with_hash_columns(ids_df, id_column, block_count)
            .groupBy("block")
            .agg(
                *(
                    F.bit_or(_bit_mask(i)).alias(name)
                    for i, name in enumerate(_WORD_COLUMNS)
                )
            )
        )
        return cls(blocks_df, block_count)

    def screen(self, ids_df: DataFrame, id_column: str) -> DataFrame:
        """Add ``maybe_present``, which is false only for ids that are not in the filter."""
        bit_checks = [
            F.col(name).bitwiseAND(_bit_mask(i)) != 0
            for i, name in enumerate(_WORD_COLUMNS)
        ]
        maybe_present = reduce(operator.and_, bit_checks).eqNullSafe(True)
        return (
            _with_hash_columns(ids_df, id_column, self.block_count)
            .join(self.blocks, "block", "left")
            .select(*ids_df.columns, maybe_present.alias("maybe_present"))
        )


def _with_hash_columns(
    ids_df: DataFrame, id_column: str, block_count: int
) -> DataFrame:
    return ids_df.withColumns(
        {
            "block": F.pmod(F.xxhash64(id_column), block_count),
            "bits": F.xxhash64(F.lit(1), id_column),
        }
    )


def _bit_mask(word_index: int) -> Column:
    """Return a word's single-bit mask, using six bits of the id's hash as the bit position."""
    return F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))")

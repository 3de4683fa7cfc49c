"""A blocked Bloom filter stored as a table, built and probed with DataFrame functions only.

A value sets one bit in each of the eight 64-bit words of a single block (Putze et al., 2007). Each
probe therefore reads one row, so the filter can be broadcast when small and shuffle-joined at any larger size.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cabinpulse.operators.joins import lookup_join
from cabinpulse.scratch import staged

_WORDS = [f"bloom_word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


class BlockedBloomFilter(NamedTuple):
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, bits_per_value: float = 16
    ) -> "BlockedBloomFilter":
        """Build a filter on a column of a materialised table. 16 bits per value give about 0.1% false positives."""
        n_blocks = max(math.ceil(df.count() * bits_per_value / _BLOCK_BITS), 1)
        words = [bit_or(mask).alias(word) for word, mask in zip(_WORDS, _masks(column))]
        return cls(staged(df.groupBy(_block(column, n_blocks)).agg(*words)), n_blocks)

    def probe(self, df: DataFrame, column: str, salt_by: str) -> DataFrame:
        """Add a ``may_be_listed`` membership flag, which can have false positives but no false negatives."""
        joined = lookup_join(
            df.select("*", _block(column, self.n_blocks)),
            self.blocks,
            ["bloom_block"],
            salt_by,
        )
        all_bits_set = reduce(
            and_,
            [
                col(word).bitwiseAND(mask) != 0
                for word, mask in zip(_WORDS, _masks(column))
            ],
        )
        return joined.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias("may_be_listed")
        )


def _block(column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(n_blocks)).alias("bloom_block")


def _masks(column: str) -> list[Column]:
    """Return a single-bit mask for each word, selected by six bits of a second hash."""
    second_hash = xxhash64(lit(len(_WORDS)), column)
    bits = [
        shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORDS))
    ]
    return [call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits]

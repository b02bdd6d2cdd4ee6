"""A distributed Bloom filter stored as a DataFrame, so no single node has to build or hold it.

This is a split-block filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): a key sets one bit in each of the eight words of one block. Each block is a row, so building
is an aggregation and probing is a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.functions.logic import all_of

_WORDS = [f"word_{i}" for i in range(8)]

# 16 bits per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on the `key` column, sized by the row count of `df`."""
    block_count = F.lit(math.ceil(df.count() / _KEYS_PER_BLOCK) or 1).cast("bigint")
    blocks = df.groupBy(_block_index(key, block_count).alias("block"))
    words = blocks.agg(*[F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORDS])
    return words.withColumn("block_count", block_count)


def with_membership(
    df: DataFrame, key: str, bloom: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for every key in the filter and for rare false positives.

    Expects the keys in `df` to be distinct.
    """
    first_block = bloom.select("block_count").first()
    block = _block_index(key, F.lit(first_block.block_count if first_block else 1))
    probed = df.withColumn("block", block).join(bloom, "block", "left")
    all_bits_set = all_of(
        F.col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORDS
    )
    return probed.select(*df.columns, all_bits_set.eqNullSafe(True).alias(flag_col))


def _block_index(key: str, block_count: Column) -> Column:
    return F.pmod(F.xxhash64(key), block_count)


def _bit_mask(key: str, word: str) -> Column:
    position = F.pmod(F.xxhash64(key, F.lit(_WORDS.index(word))), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

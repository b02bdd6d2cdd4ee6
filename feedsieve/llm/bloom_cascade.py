"""Exact membership without a join: a cascade of Bloom filters (Larisch et al., "CRLite", 2017).

Level 0 stores the member keys. Level 1 stores the non-members in the universe that are false
positives of level 0, level 2 the members that are false positives of level 1, and so on until a
level has no false positives. The first level that rejects a key determines its membership. The
result is exact for every key in the universe, and a lookup is a column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.session import materialize

# Each level after the first has a false positive rate of 1/16.
_LATER_LEVEL_HASH_COUNT = 4


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter stored as 64-bit words, with hash functions seeded by its depth."""

    depth: int
    hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, depth: int, num_hashes: int
    ) -> BloomLevel:
        """Build a filter for `num_keys` keys with a false positive rate of 2 ** -num_hashes."""
        level = cls(
            depth, num_hashes, [0] * math.ceil(num_keys * num_hashes / math.log(2) / 64)
        )
        positions = F.transform(
            level._seeds(), lambda seed: level._place(F.col("key"), seed)
        )
        bits = keys.select(F.explode(positions).alias("place")).groupBy(
            F.shiftright("place", 6)
        )
        for index, word in bits.agg(
            F.expr("bit_or(shiftleft(1L, place & 63))")
        ).collect():
            level.words[index] = word
        return level

    def passes(self, key: Column) -> Column:
        # A string literal is sent to the JVM in one call, then constant-folded into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(seed: Column) -> Column:
            position = self._place(key, seed)
            return (
                F.getbit(words[F.shiftright(position, 6)], position.bitwiseAND(63)) == 1
            )

        return F.forall(self._seeds(), is_bit_set)

    def _seeds(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _place(self, key: Column, seed: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.depth), seed, key), 64 * len(self.words)
        ).cast("int")


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternately store member keys and non-member false positives."""

    levels: list[BloomLevel]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade that distinguishes `members` from all other keys in `universe`.

        Both inputs need a non-null `key` column and may contain duplicates. Level 0 is sized to
        yield fewer false positives than there are members. The cascade, which is embedded in the
        query plan, thus takes under ten bytes per member for a universe up to 2 ** 40 times larger.
        """
        num_keys = members.count()
        if not num_keys:
            return cls([])
        num_hashes = max(1, math.ceil(math.log2(1 + universe.count() / num_keys)))
        levels = [BloomLevel.of(members, num_keys, 0, num_hashes)]
        positives = universe.filter(levels[0].passes(F.col("key")))
        tagged = members.selectExpr("key", "0 AS side").union(
            positives.selectExpr("key", "1")
        )
        unresolved = materialize(
            tagged.groupBy("key").agg(F.min("side").alias("side")), "cascade"
        )
        while True:
            is_level_key = F.col("side") == len(levels) % 2
            level_keys = unresolved.filter(is_level_key)
            if not (num_keys := level_keys.count()):
                return cls(levels)
            levels.append(
                BloomLevel.of(
                    level_keys, num_keys, len(levels), _LATER_LEVEL_HASH_COUNT
                )
            )
            unresolved = unresolved.filter(
                is_level_key | levels[-1].passes(F.col("key"))
            )

    def contains(self, key: Column) -> Column:
        """Test whether `key` is a member. Only valid for members and keys in the universe."""
        results = [
            F.when(~level.passes(key), level.depth % 2 == 1) for level in self.levels
        ]
        return F.coalesce(*results, F.lit(len(self.levels) % 2 == 1))

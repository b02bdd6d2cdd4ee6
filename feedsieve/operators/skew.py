"""Skew-aware joins and windows that stay parallel when one key holds a large share of the rows.

Aggregations need no skew handling, because partial aggregation reduces a hot key before the
shuffle. Windows and shuffle joins instead send all rows for a key to one task. These operators
detect hot keys by sampling and process them separately. The sample only affects the execution
path: both paths are exact, and without hot keys the plan is a plain join or window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsieve.session import fits_broadcast, materialize, get_shuffle_partitions

# Minimum row count for a key to be considered hot, regardless of its share of the data.
HOT_KEY_ROWS_SETTING = "spark.feedsieve.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 40_000

_SAMPLED_ROWS_OF_HOT_KEY = 100
# Salt buckets are hash-partitioned and may collide, so keep each well below one task's share.
_PARTS_PER_SHARE = 8
_ROWS_PER_BLOCK = 256


@dataclass(frozen=True)
class SkewedGroups:
    """Grouping columns and their hot keys: those with more than one task's share of the rows.

    There are always fewer hot keys than shuffle partitions. `shares` maps each hot key's hash to
    the number of tasks its rows would fill.
    """

    keys: tuple[str, ...]
    shares: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> SkewedGroups:
        """Detect the hot keys in `df`. This scans the key columns and shuffles only a sample."""
        min_rows = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        fraction = min(1.0, _SAMPLED_ROWS_OF_HOT_KEY / min_rows)
        num_partitions = get_shuffle_partitions(df)
        sample = df.select(*keys).sample(fraction=fraction, seed=1)
        key_counts = sample.rollup(F.xxhash64(*keys)).count()
        top_counts = dict(key_counts.orderBy(F.desc("count")).take(num_partitions + 1))
        threshold = max(min_rows * fraction, top_counts.pop(None, 0) / num_partitions)
        return cls(
            keys,
            {
                key: math.ceil(n / threshold)
                for key, n in top_counts.items()
                if n > threshold
            },
        )

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(*self.shares)

    @property
    def parts(self) -> Column:
        """The number of salt buckets for the row's key: 1 unless the key is hot."""
        shares = F.create_map(
            *[F.lit(n) for entry in self.shares.items() for n in entry]
        )
        key_shares = F.try_element_at(
            shares.cast("map<bigint, bigint>"), F.xxhash64(*self.keys)
        )
        return F.coalesce(key_shares * _PARTS_PER_SHARE, F.lit(1))

    def part_of(self, row_key: Column) -> Column:
        """Return the row's zero-based salt. Hashing in the partition ID spreads duplicate rows."""
        return F.pmod(F.xxhash64(row_key, F.spark_partition_id()), self.parts)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` that has at most one row per key (inner, left, semi or anti).

    Spark broadcasts a lookup that is within the broadcast threshold. A lookup not known to fit is
    materialized first, since most aggregates are far smaller than their size estimate. If it is
    still too large, only its hot-key rows (fewer than the shuffle partition count) are broadcast,
    so only rows with other keys are shuffled.
    """
    keys = list(on)
    if fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    lookup = materialize(_align_key_types(lookup, df, keys), "lookup")
    if df.isStreaming or fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    groups = SkewedGroups.of(df, *keys)
    if not groups.shares:
        return df.join(lookup, keys, how)
    hot_rows = df.filter(groups.is_hot).join(
        F.broadcast(lookup.filter(groups.is_hot)), keys, how
    )
    return df.filter(~groups.is_hot).join(lookup, keys, how).unionByName(hot_rows)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` that may have duplicate keys (inner or left).

    Unless the lookup can be broadcast, hot keys are salted and their lookup rows are replicated
    for each salt value. Null keys never match, but are salted like any other key.
    """
    keys = list(on)
    if (
        df.isStreaming
        or fits_broadcast(lookup)
        or not (groups := SkewedGroups.of(df, *keys)).shares
    ):
        return df.join(lookup, keys, how)
    salted = df.withColumn("_part", groups.part_of(F.struct("*")))
    all_salts = F.explode(F.sequence(F.lit(0), groups.parts - 1))
    replicated = _align_key_types(lookup, df, keys).withColumn("_part", all_salts)
    return salted.join(replicated, [*keys, "_part"], how).drop("_part")


def block_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join. Both inputs must be materialized and have no duplicate rows.

    A key's output size is the product of its row counts, so it can be large even for small inputs.
    Its rows on each side are hashed into blocks, and the block pairs are distributed across tasks.
    """
    sides = left.select(key, F.lit(0).alias("_side")).union(right.select(key, F.lit(1)))
    counts = [
        F.ceil(F.count_if(F.col("_side") == side) / _ROWS_PER_BLOCK) for side in (0, 1)
    ]
    blocks = sides.groupBy(key).agg(F.array(*counts).alias("_blocks"))
    blocks = materialize(blocks.filter("_blocks[0] * _blocks[1] > 1"), "join-blocks")
    if blocks.isEmpty():
        return left.join(right, key)
    join_keys = [key, "_block_0", "_block_1"]

    def assign_blocks(df: DataFrame, side: int) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.coalesce(F.col("_blocks")[n], F.lit(1)) for n in (side, 1 - side)
        )
        return (
            lookup_join(df, blocks, [key], "left")
            .withColumn(f"_block_{side}", F.pmod(F.xxhash64(*df.columns), num_blocks))
            .withColumn(
                f"_block_{1 - side}",
                F.explode(F.sequence(F.lit(0), num_other_blocks - 1)),
            )
            .drop("_blocks")
            .repartition(get_shuffle_partitions(df), *join_keys)
        )

    return (
        assign_blocks(left, 0)
        .join(assign_blocks(right, 1), join_keys)
        .drop(*join_keys[1:])
    )


def repartition_for_write(
    df: DataFrame, groups: SkewedGroups, row_key: Column
) -> DataFrame:
    """Repartition for a partitioned write: one task per small output partition, many per large one.

    `row_key` must be deterministic across task retries. The salt includes the Spark partition ID
    to spread duplicate rows.
    """
    salt_cols = [groups.part_of(row_key)] if groups.shares else []
    return df.repartition(get_shuffle_partitions(df), *groups.keys, *salt_cols)


def scan_in_order(
    df: DataFrame,
    groups: SkewedGroups,
    order_by: Sequence[str],
    *,
    sum_before: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    sum_of_group: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply window functions per group in ascending `order_by` order, which must have no ties.

    Each mapping pairs output column names with their input expressions:

    - `sum_before`: the sum over the group's preceding rows, or 0 for the first row. Summing ones
      gives the row's position.
    - `last_before`: the last non-null value in the group's preceding rows. A struct is never null,
      so it gives the previous row.
    - `sum_of_group`: the sum over the whole group.

    Hot groups are range-partitioned into consecutive slices. Each slice is scanned independently
    and then adjusted with a one-row summary of the preceding slices.
    """
    scan = _OrderedScan(sum_before or {}, last_before or {}, sum_of_group or {})
    if not groups.shares:
        return scan.within(df, groups.keys, order_by)
    cold_rows = scan.within(df.filter(~groups.is_hot), groups.keys, order_by)
    return cold_rows.unionByName(
        scan.in_slices(df.filter(groups.is_hot), groups.keys, order_by)
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add global row numbers starting at 1, avoiding a large single-partition window.

    Rows are numbered in ascending order of the `order_by` columns, which must form a unique key.
    """
    single_group = df.withColumn("_all", F.lit(0))
    groups = SkewedGroups.of(single_group, "_all")
    numbered = scan_in_order(
        single_group, groups, order_by, sum_before={output_col: F.lit(1)}
    )
    return numbered.withColumn(output_col, F.col(output_col) + 1).drop("_all")


def _align_key_types(
    df: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the keys to their types in `reference`, since a value's hash depends on its type."""
    return df.withColumns(
        {k: F.col(k).cast(reference.schema.toNullable()[k].dataType) for k in keys}
    )


@dataclass(frozen=True)
class _OrderedScan:
    sum_before: Mapping[str, Column]
    last_before: Mapping[str, Column]
    sum_of_group: Mapping[str, Column]

    def within(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                n: F.coalesce(F.sum(c).over(preceding), F.lit(0))
                for n, c in self.sum_before.items()
            }
            | {
                n: F.last(c, ignorenulls=True).over(preceding)
                for n, c in self.last_before.items()
            }
            | {n: F.sum(c).over(unbounded) for n, c in self.sum_of_group.items()}
        )

    def in_slices(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        num_partitions = get_shuffle_partitions(df)
        partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
        # Range bounds are sampled, so materialize to ensure both consumers see the same slices.
        sliced = materialize(
            partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
        )
        slice_carries = materialize(
            self._carried_into_slices(sliced, keys, order_by), "carried"
        )
        scanned = self.within(
            sliced.repartitionById(num_partitions, "_slice"),
            [*keys, "_slice"],
            order_by,
        )
        carry = F.col("_carried")
        return (
            scanned.withColumn("_slice", F.struct(*keys, "_slice"))
            .join(slice_carries, "_slice")
            .withColumns(
                {name: F.col(name) + carry[name] for name in self.sum_before}
                | {name: F.coalesce(name, carry[name]) for name in self.last_before}
                | {name: carry[name] for name in self.sum_of_group}
            )
            .drop("_slice", "_carried")
        )

    def _carried_into_slices(
        self, sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Compute each slice's carry-in values by running the scan over one summary row per slice.

        The row count is at most the number of partitions plus the number of hot keys.
        """
        sums = {**self.sum_before, **self.sum_of_group}
        summaries = sliced.groupBy(*keys, "_slice").agg(
            *[F.sum(value).alias(name) for name, value in sums.items()],
            *[
                F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias(
                    name
                )
                for name, value in self.last_before.items()
            ],
        )
        agg_specs = (self.sum_before, self.last_before, self.sum_of_group)
        summary_scan = _OrderedScan(
            *({name: F.col(name) for name in spec} for spec in agg_specs)
        )
        return summary_scan.within(summaries, keys, ["_slice"]).select(
            F.struct(*keys, "_slice").alias("_slice"),
            F.struct(*sums, *self.last_before).alias("_carried"),
        )

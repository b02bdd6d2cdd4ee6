"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.operators.skew import SkewedGroups, scan_in_order


def cumulative_counts(
    counts: DataFrame, groups: SkewedGroups, value_col: str
) -> DataFrame:
    """Add `below`, the number of rows with a smaller value, and `total`, the group's row count.

    `counts` holds the `count` of each distinct value per group. Only distinct values are sorted,
    and no group is ever held in memory.
    """
    count = F.col("count")
    return scan_in_order(
        counts,
        groups,
        [value_col],
        sum_before={"below": count},
        sum_of_group={"total": count},
    )


def percentiles(value_col: str, percents: Mapping[str, int]) -> list[Column]:
    """Build nearest-rank percentile aggregates over the output of `cumulative_counts`.

    Each returns the value at position ceil(total * percent / 100).
    """
    scaled_rank = (F.col("below") + F.col("count")) * 100
    return [
        F.min(F.when(scaled_rank >= F.col("total") * percent, F.col(value_col))).alias(
            name
        )
        for name, percent in percents.items()
    ]

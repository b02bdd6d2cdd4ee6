"""Iterative outlier removal (sigma clipping) for multiple groups at once.

Clipping can take dozens of iterations, and a scan per iteration would be slow. Instead, Spark
aggregates the values into a log-scale histogram and the iterations run on its bins. Bins that
straddle a clipping bound are split by another scan. The result is exact once every bound falls
between bins, which takes a few scans and never shuffles the raw values.

The bin count grows with the data, up to 16 per doubling of a group's values and 1,024 per split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.session import create_literal_df

_BANDS_PER_DOUBLING = 16
_PARTS_PER_SPLIT = 1024
# Prevents floating-point error from clipping a value that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-12
_RESULT_SCHEMA = "value_count bigint, rounds int, kept_count bigint, kept_mean double, upper_limit double"


class _ClipResult(NamedTuple):
    result: tuple
    bins_to_split: list[int]


def clip_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, n_sigma: float = 3.0
) -> DataFrame:
    """Remove values over `n_sigma` standard deviations from their group mean until convergence.

    The grouping keys must be low-cardinality and non-null. Returns one row per group: value_count,
    rounds (iterations that removed values), and the kept_count, kept_mean and upper_limit of the
    remaining values.
    """
    spark, keys = df.sparkSession, list(keys)
    values = df.select(
        *keys,
        F.col(value_col).alias("value"),
        F.signum(value_col).cast("int").alias("sign"),
        F.zeroifnull(F.floor(F.log2(F.abs(value_col)) * _BANDS_PER_DOUBLING)).alias(
            "band"
        ),
    )
    bin_keys = [*keys, "sign", "band"]
    bins = _build_histogram(values, bin_keys)
    while True:
        groups = bins.sort_values("least").groupby(keys)
        outcomes = {key: _clip_bins(group, n_sigma) for key, group in groups}
        to_split = [
            index for outcome in outcomes.values() for index in outcome.bins_to_split
        ]
        if not to_split:
            break
        sub_bins = _split_bins(values, bin_keys, bins.loc[to_split])
        bins = pd.concat([bins.drop(to_split), sub_bins], ignore_index=True)
    results = [(*key, *outcome.result) for key, outcome in outcomes.items()]
    return create_literal_df(
        spark, results, f"{df.select(keys).schema.toDDL()}, {_RESULT_SCHEMA}"
    )


def _build_histogram(
    values: DataFrame, bin_keys: list[str], *split_keys: Column
) -> pd.DataFrame:
    # Scaling by a power of two is exact and keeps the square of any double in range.
    scale = F.pow(2.0, F.floor(F.col("band") * 0.9 / _BANDS_PER_DOUBLING))
    aggs = {
        "n": F.count("*"),
        "least": F.min("value"),
        "greatest": F.max("value"),
        "centre": F.avg(F.col("value") / scale) * scale,
        "spread": F.stddev_pop(F.col("value") / scale) * scale,
    }
    bins = values.groupBy(*bin_keys, *split_keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return bins.select(*bin_keys, *aggs).toArrow().to_pandas()


def _split_bins(
    values: DataFrame, bin_keys: list[str], bins: pd.DataFrame
) -> pd.DataFrame:
    ranges = create_literal_df(
        values.sparkSession,
        bins[[*bin_keys, "least", "greatest"]].itertuples(index=False),
        f"{values.select(bin_keys).schema.toDDL()}, low double, high double",
    )
    values_in_range = values.join(ranges, bin_keys).where("value BETWEEN low AND high")
    sub_bin = F.floor(F.expr("(value - low) / (high - low)") * _PARTS_PER_SPLIT)
    return _build_histogram(values_in_range, bin_keys, F.col("low"), sub_bin)


def _clip_bins(bins: pd.DataFrame, n_sigma: float) -> _ClipResult:
    """Sigma-clip a group's sorted bins. A bin that straddles a bound is classified by its mean."""
    counts, mins, maxs = (bins[name].to_numpy() for name in ("n", "least", "greatest"))
    means = bins["centre"].to_numpy().clip(mins, maxs)
    stddevs = bins["spread"].to_numpy()
    inliers = np.arange(len(bins))
    straddles = np.zeros(len(bins), bool)
    n_rounds = 0
    while True:
        magnitude = max(-mins[inliers[0]], maxs[inliers[-1]])
        scale = math.ldexp(0.5, math.frexp(magnitude)[1])
        centroids = means[inliers] / scale
        mean = np.average(centroids, weights=counts[inliers]).clip(
            centroids[0], centroids[-1]
        )
        variances = (centroids - mean) ** 2 + (stddevs[inliers] / scale) ** 2
        margin = n_sigma * math.sqrt(np.average(variances, weights=counts[inliers]))
        low = mean - margin * _TOLERANCE_FACTOR
        high = mean + margin * _TOLERANCE_FACTOR
        starts = mins[inliers] / scale
        ends = maxs[inliers] / scale
        straddles[inliers] |= (starts < low) & (low <= ends) | (starts <= high) & (
            high < ends
        )
        in_bounds = (low <= centroids) & (centroids <= high)
        if in_bounds.all():
            break
        inliers = inliers[in_bounds]
        n_rounds = n_rounds + 1

    # Splitting bins shifts the bounds slightly, so split the adjacent bins as well.
    near_bound = np.convolve(straddles, [1, 1, 1])[1:-1] > 0
    mean_and_limit = float(mean) * scale, float(mean + margin) * scale
    result = int(counts.sum()), n_rounds, int(counts[inliers].sum()), *mean_and_limit
    return _ClipResult(result, list(bins.index[near_bound & (mins < maxs)]))

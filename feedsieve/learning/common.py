"""Shared model helpers: the holdout split and quantization for scalable medians."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsieve.functions.values import timestamp_literal

HOLDOUT_FROM = datetime(2024, 11, 1)


def is_holdout(holdout_from: datetime) -> Column:
    """Flag holdout rows by landing time, so models are evaluated on later data as in production."""
    return F.col("landed_at") >= timestamp_literal(holdout_from)


def quantize_log(log_value: Column) -> Column:
    """Round a log value to the nearest 0.01, giving steps of about 1%.

    An exact median keeps one counter per distinct value. Quantizing limits this to a few hundred
    counters regardless of group size, and the result is independent of row order.
    """
    return F.rint(log_value * 100) / 100

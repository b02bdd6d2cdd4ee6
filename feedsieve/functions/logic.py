"""Helpers to combine conditions and avoid re-evaluating expensive expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but for expensive columns used in downstream filters or joins.

    The optimizer inlines a projected expression into every predicate that references it, so a field
    would be re-parsed for each one. A single-row generator acts as an optimization barrier.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, F.inline(F.array(values)))

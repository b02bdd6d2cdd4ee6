"""Normalize source file headers into column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsieve.functions.logic import bind
from feedsieve.functions.text import is_blank, strip


def column_names(header: Column) -> Column:
    """Return a normalized column name for each header cell.

    A blank cell becomes 'Unnamed: <position>' and the k-th exact duplicate gets the suffix '.<k>'.
    Names are then stripped and their spaces replaced with underscores, so
    ['a', 'a', ' a', 'b c', ''] becomes ['a', 'a.1', 'a', 'b_c', 'Unnamed:_4'].
    """

    def fill_blank(cell: Column, position: Column) -> Column:
        placeholder = F.concat(F.lit("Unnamed: "), position.cast("string"))
        return F.when(is_blank(cell), placeholder).otherwise(cell)

    def suffix_duplicates(names: Column) -> Column:
        def add_suffix(name: Column, position: Column) -> Column:
            dup_count = position - F.size(
                F.array_remove(F.slice(names, F.lit(1), position), name)
            )
            return F.concat_ws(".", name, F.nullifzero(dup_count).cast("string"))

        return F.when(_all_distinct(names), names).otherwise(
            F.transform(names, add_suffix)
        )

    names = bind(F.transform(header, fill_blank), suffix_duplicates)
    return F.transform(
        names, lambda name: F.replace(strip(name), F.lit(" "), F.lit("_"))
    )


def first_occurrence_positions(names: Column) -> Column:
    """Return the zero-based positions of the columns to keep: the first occurrence of each name."""

    def position_if_first(name: Column, position: Column) -> Column:
        return F.when(
            ~F.array_contains(F.slice(names, F.lit(1), position), name), position
        )

    all_positions = F.transform(names, lambda _, position: position)
    first_positions = F.array_compact(F.transform(names, position_if_first))
    return F.when(_all_distinct(names), all_positions).otherwise(first_positions)


def position_of(names: Column, target: Column) -> Column:
    """Return the zero-based position of the first name equal to `target`, or null if absent."""
    return (F.nullif(F.array_position(names, target), F.lit(0)) - 1).cast("int")


def _all_distinct(names: Column) -> Column:
    """Check that all names are unique, the common case that needs no pairwise comparison."""
    return F.size(F.array_distinct(names)) == F.size(names)

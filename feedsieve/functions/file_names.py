"""Derive a delivery's file format and the raw table it overwrites from its file name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsieve.functions.text import is_blank


def file_name_or_default(file_name: Column, run_time: datetime) -> Column:
    """Default a blank file name to a CSV name based on the run timestamp."""
    default = f"unknown_{run_time.strftime('%Y%m%d%H%M%S')}.csv"
    return F.when(is_blank(file_name), default).otherwise(file_name)


def is_delimited(file_name: Column) -> Column:
    return file_name.rlike(r"(?i)\.(?:csv|txt)\z")


def is_workbook(file_name: Column) -> Column:
    return file_name.rlike(r"(?i)\.xlsx\z")


def table_name(file_name: Column) -> Column:
    """Return 'raw_' plus the name up to its first dot, collapsing non-word characters to '_'."""
    stem = F.substring_index(file_name, ".", 1)
    return F.concat(F.lit("raw_"), F.regexp_replace(stem, r"[^\p{L}\p{N}_]+", "_"))

"""Safe casting: parse staged text into numbers or dates, returning null for invalid input.

Three terms are used throughout the library. Text is *well-formed* if one of the `parse_`
functions accepts it and *malformed* if it is neither well-formed nor blank. A field's *value* is
its parsed text, except that '' is treated as 0 (1900-01-01 for dates), matching SQL database
casts. Spark's built-in casts are more permissive ('NaN', '1.5d', a bare year), so each cast is
guarded by a regex.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.functions.logic import with_columns_evaluated_once
from feedsieve.functions.text import is_blank

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PARTS = {
    "yyyy": r"(?:[2-9]\d\d\d|1[89]\d\d|17[6-9]\d|175[3-9])",
    "MM": r"(?:0[1-9]|1[0-2])",
    "dd": r"(?:0[1-9]|[12]\d|3[01])",
    "HH:mm:ss": r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}

# Additional date formats that can be enabled per feed. T is a literal character.
DATE_FORMATS = (
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "yyyyMMdd",
    "yyyy-MM-ddTHH:mm:ss",
)

EMPTY_DATE = datetime(1900, 1, 1)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+{pattern} *+\z")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp_ntz literal, independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(_matches_pattern(text, _INTEGER), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    number = text.try_cast("double")
    return F.when(
        _matches_pattern(text, _DECIMAL) & (F.abs(number) < float("inf")), number
    )


def default_date_formats(day_first: bool = False) -> tuple[str, ...]:
    return (
        "yyyy-MM-dd",
        "yyyy-MM-dd HH:mm:ss",
        "dd-MM-yyyy" if day_first else "MM-dd-yyyy",
    )


def parse_date(text: Column, day_first: bool = False) -> Column:
    """Parse a date using `default_date_formats`."""
    return parse_date_formats(text, default_date_formats(day_first))


def parse_date_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a valid date in the years 1753 to 9999, using the first match in `formats`."""
    trimmed = F.trim(text)

    def to_iso_string(fmt: str) -> Column:
        pattern = re.sub(
            "|".join(_DATE_PARTS), lambda match: _DATE_PARTS[match[0]], fmt
        )
        if fmt.startswith("yyyy-MM-dd"):
            return F.when(_matches_pattern(text, pattern), trimmed)
        parts = [
            trimmed.substr(fmt.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ]
        return F.when(_matches_pattern(text, pattern), F.concat_ws("-", *parts))

    return F.coalesce(*map(to_iso_string, formats)).try_cast("timestamp_ntz")


PARSERS = {
    "invoice_no": parse_integer,
    "invoice_dt": parse_date,
    "qty": parse_integer,
    "price_amt": parse_price,
    "partner_code": parse_integer,
}


@functools.cache
def parsed(field: str) -> Column:
    """Return the parsed field, or null if its text is not well-formed."""
    return PARSERS[field](F.col(field))


def with_parsed_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Replace `fields` with their parsed values, or null where the text is not well-formed."""
    return with_columns_evaluated_once(df, {field: parsed(field) for field in fields})


def filter_well_formed_rows(df: DataFrame, *fields: str) -> DataFrame:
    """Parse `fields` and keep only rows where all of them are well-formed."""
    return with_parsed_fields(df, *fields).dropna(subset=fields)


def is_malformed(field: str, text: Column | None = None) -> Column:
    """Check whether `text` (default: the field's column) is neither blank nor well-formed."""
    text = F.col(field) if text is None else text
    return ~is_blank(text) & PARSERS[field](text).isNull()


def find_malformed_cells(
    df: DataFrame, fields: Sequence[str], *id_cols: str
) -> DataFrame:
    """Return one row per malformed cell in `fields`: `id_cols`, field_name and original_text."""
    cells = [
        F.struct(
            F.lit(f).alias("field_name"),
            F.when(is_malformed(f), F.col(f)).alias("text"),
        )
        for f in fields
    ]
    unpivoted = df.select(
        *id_cols, F.inline(F.array(*cells)).alias("field_name", "original_text")
    )
    return unpivoted.filter(F.isnotnull("original_text"))


def typed_value(field: str, value: Column | None = None) -> Column:
    """Return `value` (default: `parsed(field)`), or 0 (`EMPTY_DATE` for dates) for a '' field."""
    default = timestamp_literal(EMPTY_DATE) if field == "invoice_dt" else F.lit(0)
    return F.when(F.col(field) == "", default).otherwise(
        parsed(field) if value is None else value
    )


def decimal_sum(column: Column | str) -> Column:
    """Sum 64-bit integers exactly, using a decimal to avoid overflow."""
    column = F.col(column) if isinstance(column, str) else column
    return F.sum(column.cast("decimal(28,0)"))


def truncated_mean(column: Column) -> Column:
    """Return the exact mean of 64-bit integers truncated toward zero, or null if there are none."""
    return F.call_function(
        "div", decimal_sum(column), F.nullif(F.count(column), F.lit(0))
    )


def bounded_mean(column: Column) -> Column:
    """Return the mean of doubles, clamped to [min, max] so identical values never exceed it.

    If the sum overflows, the values are first scaled down by a power of two, which is exact.
    """
    raw_mean = F.avg(column)
    rescaled_mean = F.avg(column / 2.0**64) * 2.0**64
    mean = F.when(F.abs(raw_mean) < float("inf"), raw_mean).otherwise(rescaled_mean)
    return F.greatest(F.min(column), F.least(F.max(column), mean))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from `start` to `end`."""
    return (end - start).cast("bigint")

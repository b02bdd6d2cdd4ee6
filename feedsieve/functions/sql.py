"""DuckDB SQL equivalents of the column functions, used by the reference queries in tests."""

from __future__ import annotations

from feedsieve.functions.text import MISSING_VALUE_TOKENS

_WHITESPACE = r"[\p{Z}\x09-\x0d\x1c-\x1f\x85]+"
_MISSING_VALUE_LITERALS = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)


def integer(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *')
        THEN try_cast({text} AS BIGINT) END"""


def price(text: str) -> str:
    return f"""CASE WHEN isfinite(try_cast({text} AS DOUBLE))
        AND regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast({text} AS DOUBLE) END"""


def date(text: str, short_format: str = "%m-%d-%Y") -> str:
    """Build SQL that parses a date, accepting only text that round-trips through its format."""
    when_clauses = [
        f"""WHEN strftime(try_strptime({text}, '{fmt}'), '{fmt}') = trim({text}, ' ')
            AND year(try_strptime({text}, '{fmt}')) >= 1753 THEN try_strptime({text}, '{fmt}')"""
        for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", short_format)
    ]
    return f"CASE {' '.join(when_clauses)} END"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE}|{_WHITESPACE}$', '', 'g')"


def clean_cell_sql(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ({_MISSING_VALUE_LITERALS}) THEN {strip_sql(cell)} END"


def normalize_text_sql(text: str) -> str:
    return f"lower(rtrim({text}, ' '))"

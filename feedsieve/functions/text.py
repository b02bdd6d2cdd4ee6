"""Text cleaning and comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the four information separators U+001C to U+001F.
WHITESPACE = (
    " \t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Strings that upstream spreadsheets and export tools write for a missing value.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_blank(text: Column | str) -> Column:
    """Check whether text is null or ''. The result is never null."""
    return F.coalesce(text, F.lit("")) == ""


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Most values start and end with a visible ASCII character, and checking for that is much cheaper
    than trimming.
    """
    text = F.col(text) if isinstance(text, str) else text
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def clean_cell(cell: Column) -> Column:
    """Return null for a missing-value token, otherwise the stripped text.

    Tokens are matched before stripping, so ' NA ' becomes 'NA' and ' ' becomes ''.
    """
    return F.when(~cell.isin(*MISSING_VALUE_TOKENS), strip(cell))


def fold_case(text: Column | str) -> Column:
    """Lowercase and trim trailing spaces to match a case-insensitive database collation."""
    return F.lower(F.rtrim(text))

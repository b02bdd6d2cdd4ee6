"""Parse CSV with column expressions so the data never leaves the JVM.

Spark's CSV reader requires one schema for all files and repairs malformed input. Deliveries each
have their own header, often arrive by email, and must be rejected entirely if malformed, so they
are parsed from raw bytes instead. All repeated regex groups are possessive, so matching takes
linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsieve.functions.logic import bind

# A quote opens a quoted field only at the start of the field. Anywhere else it is a literal.
_OPENING_QUOTE = r'(?<![^,\n])"'
_ORDINARY_QUOTE = r'(?<=[^,\n])"'
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_QUOTES = rf'{_OPENING_QUOTE}{_QUOTED_TEXT}"|{_ORDINARY_QUOTE}'
_QUOTES_ON_ONE_LINE = rf'{_OPENING_QUOTE}(?:[^"\n]+|"")*+"|{_ORDINARY_QUOTE}'
_RECORD = rf'(?:[^"\r\n]+|{_QUOTES}|\r(?!\n))*+'


def read_delimited(content: Column) -> Column:
    """Parse file bytes into a struct of `rows` (the header, then the records) and `fault`.

    `fault` holds the parse error, or null on success. Records may have fewer fields than the header.
    """

    def validate(text: Column, rows: Column) -> Column:
        has_extra_fields = F.exists(
            rows, lambda record: F.size(record) > F.size(rows[0])
        )
        parse_error = (
            F.when(text.isNull(), "not UTF-8")
            .when(rows.isNull(), "a quote is left open")
            .when(F.size(rows) == 0, "no header")
            .when(has_extra_fields, "a record has more fields than the header")
        )
        return F.struct(rows.alias("rows"), parse_error.alias("fault"))

    def parse(text: Column) -> Column:
        rows = F.transform(split_records(text), split_fields)
        return bind(rows, lambda bound_rows: validate(text, bound_rows))

    return bind(decode_utf8(content), parse)


def decode_utf8(content: Column) -> Column:
    """Decode bytes and strip the byte order mark. Return null for invalid UTF-8."""
    return F.regexp_replace(
        F.try_validate_utf8(content.cast("string")), r"^\x{FEFF}", ""
    )


def quotes_are_closed(text: Column) -> Column:
    """Check that every quoted field has a closing quote."""
    return _all_quotes_match(text, _QUOTES)


def first_record(text: Column) -> Column:
    """Return the first record with its line ending, or '' if missing or its quote is unclosed."""
    return F.regexp_extract(
        _with_line_end(text), rf"^(?:[ \t]*+\r?\n)*+({_RECORD}\r?\n)", 1
    )


def split_records(text: Column) -> Column:
    """The records as written, without line ends; null if a quote is left open.

    Lines of only spaces and tabs are no records. Most files have no line break inside quotes, and
    are simply split into lines.
    """
    terminated = _with_line_end(text)
    lines = F.split(F.replace(terminated, F.lit("\r\n"), F.lit("\n")), "\n")
    records = F.when(_all_quotes_match(text, _QUOTES_ON_ONE_LINE), lines).when(
        quotes_are_closed(text),
        F.regexp_extract_all(terminated, F.lit(rf"\G({_RECORD})\r?\n")),
    )
    return F.filter(records, lambda record: F.ltrim(record, F.lit(" \t")) != "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf'\G,((?:"{_QUOTED_TEXT}")?+[^,]*+)')
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _all_quotes_match(text: Column, pattern: str) -> Column:
    return ~text.contains('"') | text.rlike(rf'^(?:[^"]+|{pattern})*+\z')


def _with_line_end(text: Column) -> Column:
    return F.concat(text, F.lit("\n"))


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)^"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(field, pattern, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)

"""Map each feed's source columns to the seven staging fields.

Every record includes its header, so a single projection maps all feeds, with no per-feed or
per-file branching and no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.functions.headers import column_names, position_of
from feedsieve.functions.logic import with_columns_evaluated_once
from feedsieve.functions.text import clean_cell
from feedsieve.schema import FEED_LAYOUTS, FIELDS, STAGING_WIDTHS, FeedLayout

Layouts = Sequence[FeedLayout]


def lookup_by_feed(
    layouts: Layouts,
    get_items: Callable[[FeedLayout], list],
    element_type: str = "string",
) -> Column:
    """Look up a constant array of `element_type` by feed_no; return null for unknown feeds."""
    entries = json.dumps(
        [{"feed_no": feed.feed_no, "items": get_items(feed)} for feed in layouts]
    )
    lookup = F.from_json(
        F.lit(entries), f"array<struct<feed_no int, items array<{element_type}>>>"
    )
    return F.try_element_at(F.map_from_entries(lookup), F.col("feed_no"))


def has_layout(layouts: Layouts) -> Column:
    return F.col("feed_no").isin(*[layout.feed_no for layout in layouts])


def feed_no_for_table(table_name: Column, layouts: Layouts = FEED_LAYOUTS) -> Column:
    """Return the feed number for a raw table name, or null if no feed matches."""
    padded = F.concat(table_name, F.lit("_"))
    return F.coalesce(
        *[F.when(padded.startswith(f"{f.table}_"), f.feed_no) for f in layouts]
    )


def expected_column_names(layouts: Layouts) -> Column:
    """Return the lowercase column names for the row's feed: the seven fields, then the extras."""
    return lookup_by_feed(
        layouts, lambda feed: [name.lower() for name in feed.roles.values()]
    )


def folded_names(header: Column) -> Column:
    """Return the normalized, lowercase column names of a raw header."""
    return _lowercase_names(column_names(header))


def with_positions(
    records: DataFrame,
    roles: Sequence[str],
    layouts: Layouts,
    header: str = "header",
    normalize_header: Callable[[Column], Column] = folded_names,
) -> DataFrame:
    """Add `<role>_at`, the index of each role's source column in the row's `header`.

    Most headers match the feed layout exactly, so one comparison resolves them to a constant array
    of lowercase names. Only the remaining headers go through `normalize_header`.
    """
    matches_layout = F.col(header) == lookup_by_feed(
        layouts, lambda feed: list(feed.roles.values())
    )
    names = F.when(matches_layout, expected_column_names(layouts)).otherwise(
        normalize_header(F.col(header))
    )
    source_names = lookup_by_feed(
        layouts, lambda feed: [_lowercase_name(feed.roles.get(role)) for role in roles]
    )
    positions = {
        f"{role}_at": position_of(F.col("_names"), F.col("_wanted")[index])
        for index, role in enumerate(roles)
    }
    with_names = records.withColumns({"_names": names, "_wanted": source_names})
    return with_columns_evaluated_once(with_names, positions).drop("_names", "_wanted")


def with_role_cells(
    raw_rows: DataFrame, roles: Sequence[str], layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Add a column per role with its cleaned cell value, or null if the cell is missing.

    `raw_rows` must have feed_no, header and cells columns.
    """
    extracted = with_columns_evaluated_once(
        with_positions(raw_rows, roles, layouts), _cells_by_role(roles)
    )
    return with_columns_evaluated_once(
        extracted, {role: clean_cell(F.col(role)) for role in roles}
    )


def stage_raw_rows(raw_rows: DataFrame, layouts: Layouts = FEED_LAYOUTS) -> DataFrame:
    """Add the seven staging fields and `set_aside` to uncleaned rows of feed_no, header and cells.

    `set_aside` holds the quarantine reason, or null if the row can be staged.
    """
    return with_role_cells(raw_rows, FIELDS, layouts).withColumn(
        "set_aside", _quarantine_reason(layouts)
    )


def stage_raw_tables(
    raw_tables: DataFrame, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Like `stage_raw_rows`, but for stored raw tables with already cleaned column names and cells."""
    records = with_columns_evaluated_once(
        raw_tables, {"feed_no": feed_no_for_table(F.col("table_name"), layouts)}
    )
    indexed = with_positions(records, FIELDS, layouts, "column_names", _lowercase_names)
    return indexed.withColumns(_cells_by_role(FIELDS)).withColumn(
        "set_aside", _quarantine_reason(layouts)
    )


def _lowercase_name(name: str | None) -> str | None:
    return name and name.lower()


def _lowercase_names(names: Column) -> Column:
    return F.transform(names, lambda name: F.lower(name))


def _cells_by_role(roles: Sequence[str]) -> dict[str, Column]:
    return {role: F.get("cells", F.col(f"{role}_at")) for role in roles}


def _quarantine_reason(layouts: Layouts) -> Column:
    return F.coalesce(
        F.when(~has_layout(layouts).eqNullSafe(True), "the feed has no layout"),
        *[
            F.when(F.isnull(f"{field}_at"), f"no column for {field}")
            for field in FIELDS
        ],
        *[
            F.when(F.length(field) > width, f"{field} is over {width} characters")
            for field, width in STAGING_WIDTHS.items()
        ],
    )

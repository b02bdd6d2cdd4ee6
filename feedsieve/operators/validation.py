"""Type casting, validation and deduplication of staged rows.

Row validation needs no shuffle as long as the master tables can be broadcast. Deduplication is the
only large shuffle, and the batch means take one extra scan of two columns.
"""

from __future__ import annotations

import collections
import contextlib
import dataclasses
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsieve.functions.logic import with_columns_evaluated_once
from feedsieve.functions.text import fold_case, is_blank
from feedsieve.functions.values import (
    DATE_FORMATS,
    bounded_mean,
    parse_date_formats,
    parsed,
    timestamp_literal,
    truncated_mean,
    default_date_formats,
    typed_value,
)
from feedsieve.operators.rules import (
    Rule,
    build_error_message,
    passes,
    range_warnings,
    standard_rules,
)
from feedsieve.operators.skew import lookup_join
from feedsieve.schema import ERROR_COLUMNS, FIELDS, MEASURES, TYPED_FIELDS
from feedsieve.session import cached
from feedsieve.sources.tables import Masters


@dataclasses.dataclass(frozen=True)
class LoadOptions:
    """Options for a validation run. The defaults are strict."""

    #: Reference time for the future-date check.
    run_time: datetime = dataclasses.field(default_factory=datetime.now)
    #: Feeds that use dd-MM-yyyy instead of MM-dd-yyyy.
    day_first_feeds: Sequence[int] = ()
    #: Extra DATE_FORMATS allowed per feed, in addition to the three defaults.
    date_forms: Mapping[int, Sequence[str]] = dataclasses.field(default_factory=dict)
    #: Ignore case and trailing spaces when matching names and locations to the master tables.
    ignore_case: bool = False
    #: Keep every row with a blank invoice number instead of deduplicating them.
    keep_unnumbered: bool = False
    #: Include the partner code in the deduplication key.
    numbers_per_partner: bool = False
    #: Keep each accepted row's original text in the final table, as the struct `staged_text`.
    keep_text: bool = False
    #: Custom rules, applied after the standard ones.
    extra_rules: Sequence[Rule] = ()

    def __post_init__(self) -> None:
        if unknown := set().union(*self.date_forms.values()).difference(DATE_FORMATS):
            raise ValueError(
                f"{sorted(unknown)} are none of the date forms {DATE_FORMATS}"
            )

    def date_reading(self) -> Column | None:
        """Parse invoice_dt with per-feed formats, or return None if all feeds use the defaults."""
        feeds_by_formats = collections.defaultdict(list)
        for feed_no in sorted({*self.day_first_feeds, *self.date_forms}):
            formats = default_date_formats(day_first=feed_no in self.day_first_feeds)
            feeds_by_formats[(*formats, *self.date_forms.get(feed_no, ()))].append(
                feed_no
            )
        parsed_date = parsed("invoice_dt") if feeds_by_formats else None
        for formats, feeds in feeds_by_formats.items():
            feed_date = parse_date_formats(F.col("invoice_dt"), formats)
            parsed_date = F.when(F.col("feed_no").isin(feeds), feed_date).otherwise(
                parsed_date
            )
        return parsed_date


def with_typed_values(
    df: DataFrame,
    fields: Sequence[str] = TYPED_FIELDS,
    options: LoadOptions | None = None,
) -> DataFrame:
    """Add a typed `<field>_c` column for each of `fields`, unless it already exists."""
    existing = df.columns
    typed = {
        f"{field}_c": typed_value(field)
        for field in fields
        if f"{field}_c" not in existing
    }
    if options and "invoice_dt_c" in typed:
        typed["invoice_dt_c"] = typed_value("invoice_dt", options.date_reading())
    return with_columns_evaluated_once(df, typed) if typed else df


def typed_fields() -> list[Column]:
    """Return the seven invoice columns with the final table's names and types."""
    return [F.col(f"{f}_c" if f in TYPED_FIELDS else f).alias(f) for f in FIELDS]


def with_membership_flag(
    df: DataFrame, flag_col: str, keys: Sequence[Column], lookup_df: DataFrame
) -> DataFrame:
    """Add `flag_col`, which is true where `keys` match a row of `lookup_df`.

    Null keys never match, and duplicate lookup rows do not fan out the join.
    """
    join_keys = [f"_key_{position}" for position in range(len(keys))]
    flagged_df = lookup_df.toDF(*join_keys).distinct().withColumn(flag_col, F.lit(True))
    joined_df = lookup_join(
        df.withColumns(dict(zip(join_keys, keys))), flagged_df, join_keys, "left"
    )
    return joined_df.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))


def check_rows(
    df: DataFrame, masters: Masters, options: LoadOptions | None = None
) -> DataFrame:
    """Add the typed columns and the row-level flags `name_listed`, `place_listed`, `is_valid`."""
    options = options or LoadOptions()
    match_key = fold_case if options.ignore_case else F.col
    names_df = masters.partners.select(match_key("distributor_name"))
    locations_df = masters.locations.select("partner_code", match_key("location_name"))
    location_keys = [F.col("partner_code_c"), match_key("warehouse_loc")]
    df = with_typed_values(df, options=options)
    df = with_membership_flag(df, "name_listed", [match_key("cust_name")], names_df)
    df = with_membership_flag(df, "place_listed", location_keys, locations_df)
    return df.withColumn("is_valid", passes([*standard_rules(), *options.extra_rules]))


def validity_counts() -> list[Column]:
    """Return the `row_count` and `invalid_rows` aggregates for validated rows."""
    return [
        F.count("*").alias("row_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
    ]


def mean_columns() -> list[Column]:
    """Return the mean aggregates for range checks. Mean quantity is truncated, as in SQL."""
    return [
        truncated_mean(F.col("qty_c")).alias("avg_qty"),
        bounded_mean(F.col("price_amt_c")).alias("avg_price"),
    ]


def batch_warnings(staged_df: DataFrame, run_time: datetime) -> dict[str, Rule]:
    """Build the warning rules for a run.

    The means come from a scalar subquery over all rows, including invalid rows and duplicates.
    """
    means = (
        with_typed_values(staged_df, MEASURES)
        .select(F.struct(*mean_columns()))
        .scalar()
    )
    return range_warnings(timestamp_literal(run_time), means)


def all_rules(staged_df: DataFrame, options: LoadOptions) -> list[Rule]:
    """Return all rules for a run over `staged_df`, in error message order."""
    return [
        *standard_rules(batch_warnings(staged_df, options.run_time)),
        *options.extra_rules,
    ]


def validate(staged_df: DataFrame, masters: Masters, options: LoadOptions) -> DataFrame:
    """Validate every staged row and list its errors and warnings in `error_message`."""
    checked_df = check_rows(staged_df, masters, options)
    return checked_df.withColumn(
        "error_message", build_error_message(all_rules(staged_df, options))
    )


def invoice_key() -> Column:
    """Normalize the invoice number ('007' becomes '7'), keeping the raw text if unparseable."""
    return F.coalesce(F.col("invoice_no_c").cast("string"), "invoice_no")


def first_row_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group.

    Spark optimizes this filter into a per-group limit before the shuffle, so each task shuffles
    only one row for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_invoices(
    df: DataFrame,
    options: LoadOptions | None = None,
    *,
    load_order: Sequence[str] = ("row_id",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row per invoice key, by date (nulls last) and then by load order.

    Validity is ignored, so a newer invalid row supersedes an older valid one. `load_order` must
    uniquely identify a row. `within` names columns whose groups are deduplicated separately.
    """
    options = options or LoadOptions()
    df = with_typed_values(df, ["invoice_no", "invoice_dt"], options)
    # Equivalent to grouping by `invoice_key`, but numbers sort much faster than strings.
    keys = [
        F.col("invoice_no_c"),
        F.when(F.isnull("invoice_no_c"), F.col("invoice_no")),
    ]
    if options.numbers_per_partner:
        keys.append(typed_value("partner_code"))
    if options.keep_unnumbered:
        keys += [F.when(is_blank("invoice_no"), F.col(name)) for name in load_order]
    order_by = [F.desc_nulls_last("invoice_dt_c"), *map(F.desc, load_order)]
    return first_row_per_group(df, [*keys, *within], order_by)


def validate_deduplicated(
    staged_df: DataFrame,
    masters: Masters,
    options: LoadOptions,
    load_order: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Like `validate`, but deduplicate first. The means are still computed over all rows."""
    deduped_df = deduplicate_invoices(staged_df, options, load_order=load_order)
    checked_df = check_rows(deduped_df, masters, options)
    return checked_df.withColumn(
        "error_message", build_error_message(all_rules(staged_df, options))
    )


@contextlib.contextmanager
def split_by_validity(
    validated: DataFrame, *keep: str, keep_text: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield typed valid rows and raw invalid rows with their error message, computing both once.

    Each row is cached only in its output schema, and messages are built only for invalid rows. Both
    DataFrames start with the `keep` columns. With `keep_text`, valid rows also have `staged_text`.
    """
    is_valid = F.col("is_valid")
    text_cols = [F.struct(*FIELDS).alias("staged_text")] if keep_text else []
    split_df = validated.select(
        F.when(is_valid, F.struct(*keep, *typed_fields(), *text_cols)).alias(
            "accepted"
        ),
        F.when(~is_valid, F.struct(*keep, *ERROR_COLUMNS)).alias("rejected"),
    )
    with cached(split_df):
        yield tuple(
            split_df.filter(F.isnotnull(col)).select(f"{col}.*")
            for col in split_df.columns
        )

"""Canonical invoice fields, their length limits and the column layout of each feed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

FIELDS = (
    "invoice_no",
    "invoice_dt",
    "cust_name",
    "warehouse_loc",
    "qty",
    "price_amt",
    "partner_code",
)
TYPED_FIELDS = ("invoice_no", "invoice_dt", "qty", "price_amt", "partner_code")
MEASURES = ("qty", "price_amt")
ERROR_COLUMNS = (*FIELDS, "error_message")

# Maximum length, in characters, of a raw cell and of each staging field.
RAW_CELL_WIDTH = 500
STAGING_WIDTHS = {field: 100 if field in TYPED_FIELDS else 1000 for field in FIELDS}

# Invoice emails are identified by this keyword in the subject (case-insensitive).
SUBJECT_KEYWORD = "Invoice"

# Default run time for queries over a directory of tables: the 2024 year-end close.
# A fixed timestamp keeps their results reproducible.
CLOSING_TIME = datetime(2025, 1, 1)


@dataclass(frozen=True)
class FeedLayout:
    """The expected source columns of a feed.

    `columns` lists the source column for each of `FIELDS`, in that order; `transport` and `brand`
    name extra columns that are dropped in staging. The feed consists of the raw table `table` and
    every raw table whose name starts with `<table>_`.
    """

    feed_no: int
    table: str
    columns: tuple[str, ...]
    transport: str | None = None
    brand: str | None = None

    def __post_init__(self) -> None:
        if len(self.columns) != len(FIELDS):
            raise ValueError(
                f"feed {self.feed_no} must name one column for each of {FIELDS}"
            )

    @property
    def roles(self) -> dict[str, str]:
        """Mapping of field to source column, including 'transport' and 'brand' if present."""
        extras = {"transport": self.transport, "brand": self.brand}
        return dict(zip(FIELDS, self.columns)) | {k: v for k, v in extras.items() if v}


# Expected header per feed: the seven fields in order, then transport and brand if present.
_EXPECTED_HEADERS = {
    1: "invoice_no invoice_dt cust_name warehouse_loc qty price_amt partner_code"
    " transport_mode brand",
    2: "inv_no inv_date customer location quantity price partner mode brand_name",
    3: "invoiceNumber date cust warehouse qty_units amount partner_code transport brand",
    4: "inv invoice_date customer_name warehouse_location quantity price partner_code"
    " mode_of_transport brand",
    5: "invoice_no inv_dt cust_name warehouse_loc qty price_amt partner_code",
    6: "inv_no invoice_date customer location quantity price partner",
    7: "invoiceNumber date cust warehouse qty_units amount partner_code",
    8: "invoice_no inv_dt cust_name warehouse_loc qty price_amt partner_code",
    9: "inv_no invoice_date customer location quantity price partner",
    10: "invoiceNumber date cust warehouse qty_units amount partner_code",
}


def _build_standard_layout(feed_no: int, header: str) -> FeedLayout:
    names = header.split()
    columns = tuple(names[: len(FIELDS)])
    extras = names[len(FIELDS) :]
    return FeedLayout(feed_no, f"raw_customer{feed_no}", columns, *extras)


FEED_LAYOUTS = tuple(
    _build_standard_layout(*entry) for entry in _EXPECTED_HEADERS.items()
)

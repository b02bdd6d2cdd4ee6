"""Small test tables with many edge cases, ties and skewed keys.

All data is synthetic, including the deliberately corrupted files.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from feedsieve.schema import FEED_LAYOUTS, FIELDS
from tests.support.files import mail, workbook

SKEWED_INVOICE_NO = 7

PARTNERS = [
    (1, "Acme", "Email"),
    (1, "Acme", "Email"),
    (1, "Acme Two", "\tsftp\xa0"),
    (2, "Bolt, Ltd.", "SFTP"),
    (3, "Córk & <Sons>", "EMAIL "),
    (4, "Acme", "api"),
    (5, "Флот", " "),
    (6, None, None),
    (6, "", "Portal/EDI"),
    (0, "Zero", "FAX"),
    (8, "ACME", "EMAIL"),
    (9, "Al", "EMAIL"),
    (None, "Nobody", "EMAIL"),
]
LOCATIONS = [
    (1, "North"),
    (1, "North"),
    (1, "NORTH"),
    (1, "ALL"),
    (2, "Süd "),
    (3, "East"),
    (4, ""),
    (5, "Север"),
    (0, "North"),
    (6, None),
    (77, "West"),
    (None, "Mars"),
]
_SENDERS = [("1", "Acme", "North")] * 4 + [
    ("01", "Acme Two", "ALL"),
    ("2", "Bolt, Ltd.", "Süd "),
    ("+3", "Córk & <Sons>", "East"),
    (" 5 ", "Флот", "Север"),
]
_INVALID_VALUES = [None, None, "", "", " ", "ERR", "#VALUE!", "NaN"]
_INVALID_VALUES += ['say "no"', "a\r\nb", "back\\", "_x000D_"]
_INTEGER_EDGE_CASES = (
    "0|-0|007| 7 |+5|-3|12.0|12.50|1e3|1,000|7 pcs|$ 1,200.00|\t7|7\n|٧|+"
)
_INTEGER_EDGE_CASES += "|9223372036854775807|-9223372036854775808|9223372036854775808|00000000000000000000012"
_EDGE_CASES_BY_FIELD = {
    "invoice_no": [*_INTEGER_EDGE_CASES.split("|"), "INV-7", "inv-7"],
    "invoice_dt": (
        "11-09-2024|17-05-2024|05-17-2024|03-03-2024|31-02-2024|00-00-0000| 2024-07-01 |2024-02-30"
        "|2024-02-29|2023-02-29|1752-12-31|1753-01-01|9999-12-31 23:59:59|1900-01-01|2025-01-01"
        "|2025-01-01 00:00:01|2024-03-10 02:30:00|2024-07-01 24:00:00|2024-07-01 10:00:60|2024-7-1"
        "|2024-07-01T10:00:00|2024-07-01 10:00|2024|45470|01-01-1752|2024-07-01\n"
    ).split("|"),
    "cust_name": (
        "acme|Acme |ACME  |Acmee|Amce|Acm|cme|Ac|A|x|Zero|Nobody|ФЛОТ|Флоt|Cork & <Sons>|📦cme"
        "|📦|Bolt, Ltd|Bolt,\x01Ltd."
    ).split("|")
    + ["Acme" * 200, "Acme" * 200 + "s"],
    "warehouse_loc": ["north", "North  ", "Süd", "SÜD", "Mars", "West", "East"],
    "qty": _INTEGER_EDGE_CASES.split("|"),
    "price_amt": (
        ".5|2.|1.5E+03| 4.25 |-12.5|0|-0.0|1e-400|1e15|.|inf|Infinity|1.5d|1f|0x1p3|1e999|1,5|1,50"
        "|1,234.50|$1,234.50|€ 9.5|$-2,764.89|12,3456|1e"
    ).split("|"),
    "partner_code": ["0", "4", "6", "77", "999", "1.0", "P1", "-1"],
}
_EDGE_CASE_CELLS = [
    "NA",
    " NA ",
    "na",
    "null",
    "#N/A N/A",
    "\xa07\t",
    "1" * 100,
    "1" * 101,
    "é" * 500,
]
_OVERLONG_CELLS = ["x" * 501, " " + "📦" * 500 + " ", "y" * 1001]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    staged = _generate_staged_invoices(rng)
    rejected = [
        (
            *_generate_invoice_fields(rng).values(),
            "error: null price | warning: x",
            _generate_timestamp(rng) - timedelta(days=2),
        )
        for _ in range(150)
    ]
    return {
        "partner_master": PARTNERS,
        "location_master": LOCATIONS,
        "staged_invoices": staged,
        "audit_labels": [
            (row_id, int(row_id % 7 == 0)) for row_id in range(-9, 900, 3)
        ],
        "rejected_invoices": rejected + rejected[:10],
        "posted_invoices": _generate_posted_invoices(rng),
        "raw_feed_rows": _generate_raw_rows(rng),
        "sftp_files": _generate_dropped_files(rng),
        "mail_messages": _generate_emails(rng),
        "master_files": _generate_master_files(rng),
    }


def _generate_timestamp(rng: random.Random) -> datetime:
    """Generate a timestamp likely to tie or fall near a boundary, including a DST transition."""
    start = rng.choice(
        [datetime(2024, 6, 30), datetime(2024, 10, 27), datetime(2024, 12, 24)]
    )
    return start + timedelta(
        days=rng.choice([0, 0, 1, 7, 7, 8, 14, 15]),
        minutes=30 * rng.randrange(13),
        microseconds=rng.choice([0, 0, 0, 1, 999_999]),
    )


def _generate_invoice_fields(rng: random.Random) -> dict:
    code, name, location = rng.choice(_SENDERS)
    invoice_no = SKEWED_INVOICE_NO if rng.random() < 0.35 else rng.randrange(160)
    invoice_date = f"2024-06-{rng.randint(10, 30)}"
    qty = rng.choice("5567")
    price = rng.choice(["9.5", "9.50", "10", "11.25"])
    valid_fields = zip(
        FIELDS, [str(invoice_no), invoice_date, name, location, qty, price, code]
    )
    return {
        field: (
            rng.choice(_INVALID_VALUES + _EDGE_CASES_BY_FIELD[field])
            if rng.random() < 0.1
            else value
        )
        for field, value in valid_fields
    }


def _generate_staged_invoices(rng: random.Random) -> list[dict]:
    records = [_generate_invoice_fields(rng) for _ in range(450)]
    records += [
        _generate_invoice_fields(rng) | {field: value}
        for field in FIELDS
        for value in _INVALID_VALUES + _EDGE_CASES_BY_FIELD[field]
    ]
    records += (
        rng.choices(records, k=40)
        + [dict.fromkeys(FIELDS), dict.fromkeys(FIELDS, "")] * 2
    )
    rng.shuffle(records)
    return [
        {
            "row_id": i,
            "feed_no": rng.choice([1, 1, 9, 11]),
            "landed_at": _generate_timestamp(rng),
            **record,
        }
        for i, record in enumerate(records, start=-3)
    ]


def _generate_posted_invoices(rng: random.Random) -> list[tuple]:
    rows = []
    for invoice_no in [0, *range(100, 260)]:
        code, name, location = rng.choice(_SENDERS)
        invoice_date = datetime(2024, 6, rng.randint(10, 30), rng.choice([0, 0, 23]))
        qty = rng.choice([5, 5, -5, 7])
        price = rng.choice([9.5, 9.5, 10.0, 0.0, -0.0])
        rows.append((invoice_no, invoice_date, name, location, qty, price, int(code)))
    return rows


def _generate_delivery(rng: random.Random) -> tuple[int, list, list[list]]:
    """Generate a feed number, a header with possible schema drift, and the delivery's records."""
    layout = rng.choice(FEED_LAYOUTS)
    columns = list(layout.roles.items())
    for _ in range(rng.choice([0, 0, 1, 2, 3])):
        role, name = columns.pop(rng.randrange(len(columns)))
        variants = [
            [(role, name.upper())],
            [(role, f"\xa0{name.replace('_', ' ')} ")],
            [(role, name), ("note", name), ("note", name), ("note", f"{name}.1")],
            [(role, name), ("note", f" {name}"), ("note", name.title())],
            [(role, name), ("note", ""), ("note", " "), ("note", "Unnamed: 1")],
            [(role, "renamed")],
        ]
        position = rng.randrange(len(columns))
        columns[position:position] = rng.choice(variants)
    records = []
    for _ in range(rng.choice([1, 2, 3, 6, 12])):
        extra_fields = {
            "transport": rng.choice(["road", " Road", ""]),
            "brand": rng.choice("aAb "),
        }
        values = _generate_invoice_fields(rng) | extra_fields | {"note": "fragile"}
        cells = [values[role] for role, _ in columns]
        if rng.random() < 0.4:
            edge_cases = _OVERLONG_CELLS if rng.random() < 0.15 else _EDGE_CASE_CELLS
            cells[rng.randrange(len(cells))] = rng.choice(edge_cases)
        records.append(cells[: rng.choice([99, 99, 99, 99, 5, 0])])
    return layout.feed_no, [name for _, name in columns], records


def _generate_raw_rows(rng: random.Random) -> list[tuple]:
    rows = [(1, 1, [], ["stray"]), (2, 11, ["inv", None], ["1" * 501, None, "x" * 600])]
    for delivery_id in [*range(70), 5]:
        feed_no, header, records = _generate_delivery(rng)
        rows += [(delivery_id, feed_no, header, cells) for cells in records]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_file(rng: random.Random) -> tuple[str | None, bytes]:
    feed_no, header, records = _generate_delivery(rng)
    stem = f"customer{feed_no}{rng.choice(['', '_a', ' - b', '_a.v2', '_é', '0', 'x'])}"
    if rng.random() < 0.3:
        rows = [
            [cell and cell.replace("\x01", "") for cell in row]
            for row in [header, *records]
        ]
        name = f"{stem}.{rng.choice(['xlsx', 'XLSX'])}"
        content = workbook(Feed=rows, Notes=[["x"]])
    else:
        buffer = io.StringIO(rng.choice(["", chr(0xFEFF), " \t\n\n"]))
        buffer.seek(0, io.SEEK_END)
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            [header, *records]
        )
        name = rng.choice(
            [f"{stem}.csv"] * 5 + [f"{stem}.TXT"] * 3 + [f"{stem}.csv.tmp", "", None]
        )
        content = buffer.getvalue().encode()
    corrupt_variants = [
        b"",
        content[: len(content) // 2],
        content + b"\xe9",
        content + b"," * 40,
        b"a,b\n",
    ]
    return name, rng.choice(corrupt_variants) if rng.random() < 0.2 else content


def _generate_dropped_files(rng: random.Random) -> list[tuple]:
    files = [_generate_file(rng) for _ in range(60)]
    files += [files[0]] * 8 + [(None, content) for _, content in files[:4]] * 2
    return [
        (file_id, _generate_timestamp(rng), *file) for file_id, file in enumerate(files)
    ]


def _generate_emails(rng: random.Random) -> list[tuple]:
    subjects = [
        "Invoice",
        "re: e-INVOICES",
        "Übersicht " * 9 + "invoice",
        "Stock",
        None,
    ]
    empty_multipart = b"Subject: invoice\r\nContent-Type: multipart/mixed\r\n"
    messages = [b"", b"\xff\xfe not a mail", empty_multipart]
    for _ in range(30):
        files = [_generate_file(rng) for _ in range(rng.randrange(4))]
        forwarded = (
            mail("Invoice list", _generate_file(rng)) if rng.random() < 0.3 else None
        )
        messages.append(
            bytes(
                mail(
                    rng.choice(subjects),
                    *files,
                    forwarded=forwarded,
                    inline=[_generate_file(rng)],
                )
            )
        )
    return [
        (i, _generate_timestamp(rng), content)
        for i, content in enumerate(messages + messages[-2:])
    ]


def _generate_master_files(rng: random.Random) -> list[tuple]:
    def build_location_file(*extra_lines: str) -> tuple[str, bytes]:
        sampled_lines = [
            f"{code},{location or ''}"
            for code, location in LOCATIONS[:-1]
            if rng.random() < 0.8
        ]
        lines = [
            "partner code,location",
            *sampled_lines,
            "",
            ' 03 ,"Bob’s", Quay ',
            *extra_lines,
            "",
        ]
        return "location.csv", "\r\n".join(lines).encode("cp1252", "replace")

    def build_partner_file(
        *extra_rows: list, sheet: str = "Data", code: str = "partner code"
    ) -> tuple[str, bytes]:
        rows = [
            [name, partner_code, mode]
            for partner_code, name, mode in PARTNERS
            if rng.random() < 0.8
        ]
        header = ["distributor name", code, "mode of communication"]
        return "partner_data.xlsx", workbook(
            About=[["x"]], **{sheet: [header, [], *rows, *extra_rows]}
        )

    versions = [
        *(build_location_file() for _ in range(4)),
        build_location_file("4294967295," + "é" * 50),
        build_location_file("no comma", "-1,North"),
        build_location_file("4294967296,North"),
        build_location_file("1," + "x" * 51),
        build_location_file(",North"),
        ("location.csv", b""),
        ("Location.csv", build_location_file()[1]),
        *(build_partner_file() for _ in range(4)),
        build_partner_file(["x" * 255, "004294967295", ""]),
        build_partner_file(["x" * 256, 1, "API"], ["Minus", -1]),
        build_partner_file(["Half", 1.5, "API"]),
        build_partner_file(sheet="Sheet1"),
        build_partner_file(code="code"),
        ("partner_data.xlsx", b"PK broken"),
    ]
    rng.shuffle(versions)
    return [
        (file_id, _generate_timestamp(rng), *version)
        for file_id, version in enumerate(versions)
    ]

"""Small test tables covering the data quality issues found in real exports. All names and corrupt lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from stocktally.ingest.captured import HEADERS_TABLE, LINES_TABLE
from stocktally.sources.tables import (
    DELIVERIES,
    INVOICES,
    OPENING_STOCK,
    PRICE_BREAKS,
    PRICES,
    PURCHASES,
    SALES,
)
from tests.support import SCHEMAS, make_arrow_table

FIRST_DAY = date(2020, 6, 1)
NUM_DAYS = 600
VENDORS = [0, -7, 4466, 2**40 + 1, *range(11, 21)]
TEXTS = [
    "ACME",
    "ACME  ",
    "\tACME\N{NO-BREAK SPACE}",
    "acme",
    "",
    "   ",
    "NA",
    "Other Vendors",
    'Comma, "quote" and \\ backslash\\',
    '"',
    "two\nlines\r\nor\rthree",
    "#not a comment",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{IDEOGRAPHIC SPACE}\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{WINE GLASS}" * 100,
    "long " * 1000,
]
VOLUMES = [
    "750",
    " 162.5 ",
    "1e3",
    ".5",
    "-1",
    "",
    "750mL",
    "1d",
    "NaN",
    "Infinity",
    "0x10",
    "\t50",
]
TIME_SUFFIXES = [
    "",
    "",
    "",
    " 23:59",
    "T00:00:00Z",
    " 10:11:12.123456789",
    "T23:30:00-01:00",
    "T00:30+05:30",
    " 13:59+14:00",
]
INVALID_DATES = [
    "",
    "3/7/2021",
    "2021-13-01",
    "2021-02-29",
    "0000-00-00",
    "2021-1-2",
    " 2021-01-02",
    "2021-01-02\n",
    "2021-01-02Z",
    "2021-01-02T24:00",
    "2021-01-02 10:00:60",
    "2021-01-02T10:00+14:01",
]
MAX_AMOUNT = Decimal("9999999999999.99")
CORRUPT_LINES = [
    "",
    "   ",
    ",",
    '""',
    "7",
    '"7","NA",NULL,N/A,NaN',
    ' 7 ," 8 ",+9',
    '7,"never closed,3',
    '7,in"side,3',
    '7,"closed"early,3',
    '7, "padded",3',
    "1,2,3,4,5,6,7,8,9,10,11,12",
    "1,2,3,4,5,6,7,8,9,",
    "9223372036854775807,1,-9223372036854775808",
    "9223372036854775808,1,1",
    "1,2,3,4,5,6,$9.99",
    "1,2,3,4,5,6,1.234",
    "1,2,3,4,5,6,12345678901234",
    "1,2,12 cs,x",
    "\N{ARABIC-INDIC DIGIT THREE},2",
    '1,"' + 'a ""b"", ' * 5000 + '",3',
]


def write(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table to a directory as Parquet; tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the source and supply tables, plus raw CSV export tables with similar rows."""
    rng = random.Random(seed)
    source_tables = {
        name: _inject_nulls_and_duplicates(rng, rows)
        for name, rows in _generate_typical_rows(rng).items()
    }
    raw_csv_tables = _build_raw_csv_tables(rng, source_tables)
    for name, rows in _build_edge_case_rows().items():
        source_tables[name] += rows
    supply_tables = {
        name: _inject_nulls_and_duplicates(rng, rows)
        for name, rows in _generate_supply_rows(rng, source_tables[PURCHASES]).items()
    }
    return source_tables | supply_tables | raw_csv_tables


def _generate_supply_rows(
    rng: random.Random, purchases: list[dict]
) -> dict[str, list[dict]]:
    opening_stock = []
    deliveries = []
    price_breaks = []
    for purchase in purchases:
        ids = {
            key: purchase.get(key) for key in ("vendor_number", "brand", "po_number")
        }
        opening_stock.append(
            ids
            | {
                "counted_on": rng.choice([FIRST_DAY, date(2030, 1, 1)]),
                "quantity": rng.randrange(-1, 5),
            }
        )
        price_breaks.append(
            ids
            | {
                "min_quantity": rng.choice([0, 6, 24]),
                "unit_cost": rng.randrange(20) / 2,
            }
        )
        for _ in range(rng.randrange(4)):
            received_date = (purchase.get("purchase_date") or FIRST_DAY) + timedelta(
                rng.choice([-400, 0, 5, 9, 30, 7000])
            )
            quantities = {
                "quantity": rng.choice([-2, 0, 3, 6, 12]),
                "cancelled": rng.choice([0, 0, 2, -1]),
            }
            deliveries.append(ids | quantities | {"received_date": received_date})
    return {
        OPENING_STOCK: opening_stock,
        DELIVERIES: deliveries,
        PRICE_BREAKS: price_breaks,
    }


def _generate_typical_rows(rng: random.Random) -> dict[str, list[dict]]:
    sales = []
    purchases = []
    prices = []
    invoices = []

    def random_date() -> date:
        return FIRST_DAY + timedelta(rng.randrange(NUM_DAYS))

    for brand in [*range(-5, 70), 2**41]:
        vendor = rng.choice(VENDORS)
        cost = Decimal(rng.randrange(1, 40)) / 2
        description = rng.choice(TEXTS)
        product = {"vendor_number": vendor, "brand": brand}
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            listing = {
                "price": cost * rng.choice([2, 2, 3]),
                "purchase_price": cost,
                "volume": rng.choice(VOLUMES),
            }
            prices.append(
                product | listing | {"vendor_number": rng.choice([vendor, vendor, 11])}
            )
        for _ in range(rng.choice([0, 1, 2, 4])):
            price = rng.choice([cost, cost, cost, cost + 1, 0, -cost])
            units = rng.choice([-2, 0, 6, 6, 12, 12, 24, 100])
            order = {
                "po_number": rng.randrange(15),
                "quantity": units,
                "dollars": price * units,
            }
            line_item = {
                "vendor_name": rng.choice(TEXTS),
                "description": description,
                "purchase_price": price,
            }
            purchases.append(
                product | order | line_item | {"purchase_date": random_date()}
            )
            if rng.random() < 0.7:
                invoice = {
                    "vendor_number": vendor,
                    "invoice_date": random_date(),
                    "freight": rng.randrange(20) / 4,
                }
                invoices.append(order | invoice)
        for _ in range(rng.choice([0, 1, 10, 30, 60])):
            day = random_date()
            units = rng.choice([-1, 0, 1, 1, 1, 2, 3])
            sale = {
                "vendor_no": vendor,
                "vendor_name": rng.choice(TEXTS[:5]),
                "brand": brand,
            }
            sale["store"] = rng.randrange(4)
            sale["sales_date"] = (
                rng.choice(INVALID_DATES)
                if rng.random() < 0.1
                else f"{day}{rng.choice(TIME_SUFFIXES)}"
            )
            sale["loaded_at"] = datetime(day.year, day.month, day.day) + timedelta(
                rng.choice([1, 1, 1, 40])
            )
            amounts = {
                "sales_price": 2 * cost,
                "sales_dollars": 2 * cost * units,
                "excise_tax": units / 4,
            }
            sales.append(sale | amounts | {"sales_quantity": units})
    return {SALES: sales, PURCHASES: purchases, PRICES: prices, INVOICES: invoices}


def _inject_nulls_and_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Set random values to null, duplicate a sample of rows and shuffle the result."""
    rows = [
        {key: None if rng.random() < 0.04 else value for key, value in row.items()}
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _build_edge_case_rows() -> dict[str, list[dict]]:
    """Build products with zero denominators or extreme amounts, and vendors with degenerate time series."""
    sales, purchases, prices = [], [], []
    # (purchase quantity, purchase dollars, sales quantity, sales dollars)
    totals = [
        (0, 0, 5, 50),
        (0, 0, -5, -50),
        (0, 0, 0, 0),
        (-3, -30, 2, 0),
        (-3, -30, 2, -10),
        (4, 40, 4, 40),
    ]
    for brand, (
        purchase_quantity,
        purchase_dollars,
        sales_quantity,
        sales_dollars,
    ) in enumerate(totals, start=100):
        product = {
            "vendor_number": 30,
            "vendor_name": "EDGE",
            "brand": brand,
            "description": f"edge {brand}",
        }
        purchases.append(
            product
            | {
                "purchase_price": 10,
                "quantity": purchase_quantity,
                "dollars": purchase_dollars,
            }
        )
        prices.append(
            {"vendor_number": 30, "brand": brand, "price": 20, "volume": "750"}
        )
        sales.append(
            {
                "vendor_no": 30,
                "brand": brand,
                "sales_quantity": sales_quantity,
                "sales_dollars": sales_dollars,
            }
        )
    for brand, price, purchase_dollars in [(111, 100_000_000, 5), (112, 5, MAX_AMOUNT)]:
        purchase = {
            "vendor_number": 31,
            "brand": brand,
            "purchase_price": price,
            "quantity": 1,
            "dollars": purchase_dollars,
        }
        purchases += [purchase, purchase]
        prices.append({"vendor_number": 31, "brand": brand, "price": 20})

    series_by_vendor = {
        40: [9000] * 13,
        41: [8000] * 14,
        42: [None] * 20,
        43: [None] * 19 + [70_000],
        44: [30_000, 35_000, 1] + [None] * 15,
        45: [0] * 120,
        46: [-5 - day % 7 for day in range(120)],
        47: [3000 - 25 * day for day in range(120)],
    }
    for vendor, values in series_by_vendor.items():
        for offset, value in enumerate(values):
            day = str(FIRST_DAY + timedelta(NUM_DAYS - 130 + offset))
            sale = {
                "vendor_no": vendor,
                "vendor_name": f"V{vendor}",
                "brand": 1,
                "sales_date": day,
            }
            sales.append(sale | {"sales_dollars": value, "sales_quantity": value})
    sales.append(
        {"vendor_no": 48, "brand": 1, "sales_date": "never", "sales_dollars": 500_000}
    )
    sales.append(
        {"sales_date": str(FIRST_DAY + timedelta(NUM_DAYS + 5)), "sales_dollars": 1}
    )
    return {SALES: sales, PURCHASES: purchases, PRICES: prices}


def _build_raw_csv_tables(
    rng: random.Random, source_tables: Mapping[str, list[dict]]
) -> dict[str, list[dict]]:
    files = {
        "mixed [1] types.csv": [
            'id,"size, ml",a.b,late word,none',
            "1,1e3,x,1,",
            '" 2 ",.5,,2,NA',
            "-3,4.,y,two",
        ],
        "words.csv": ["word", "word", " ", "", "word", '"a,b"', "a,b"],
        "header_only.csv": ["a,b"],
        "upper.CSV": ["a", "1"],
        "purchases.csv.bak": ["a", "1"],
    }
    for name, rows in source_tables.items():
        columns = [
            column
            for column in SCHEMAS[name].names
            if column not in ("loaded_at", "excise_tax")
        ] + ["extra"]
        rng.shuffle(columns)
        lines = [
            _format_csv_line(rng, [row.get(column) for column in columns])
            for row in rows
        ]
        files[f"{name}.csv"] = [
            ",".join(columns),
            *lines,
            *CORRUPT_LINES,
            ",".join(columns),
        ]
    lines = [
        (name, line) for name, file_lines in files.items() for line in file_lines[1:]
    ]
    line_rows = [
        {"line_id": i * i - 50, "file_name": name, "line_text": line}
        for i, (name, line) in enumerate(lines)
    ]
    rng.shuffle(line_rows)
    header_rows = [
        {"file_name": name, "header_line": file_lines[0]}
        for name, file_lines in files.items()
    ]
    return {HEADERS_TABLE: header_rows, LINES_TABLE: line_rows}


def _format_csv_line(rng: random.Random, values: list) -> str:
    fields = [
        (
            rng.choice(["", "NA", "NULL"])
            if value is None
            else " ".join(str(value).splitlines())
        )
        for value in values
    ]
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ).writerow(fields)
    return buffer.getvalue()

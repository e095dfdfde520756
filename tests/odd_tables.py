"""Small retail test dataset covering the edge cases its sources allow. All malformed data is synthetic."""

import random
from datetime import date

from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    merge_table_rows,
    build_source_load,
    export_file,
    order,
    page,
    product,
    store,
    till_line,
)

_MISSING = [None, "", "  "]
_NUMBERS = [
    *_MISSING,
    "0",
    "-0",
    "-3",
    "2.75",
    ".5",
    "1e1",
    " 7 ",
    "+4.",
    "NaN",
    "n/a",
    "12,50",
    "$5",
    "1d",
    "0.125",
]
_VALID_TIMESTAMPS = [
    "2024-02-29 23:59:59",
    "2024-12-31 23:30:00",
    "2025-01-01 00:00:00",
    "2025-02-03 08:15:00",
]
_MALFORMED_TIMESTAMPS = [
    "31-13-2025",
    "2025-02-30 10:00:00",
    "2025-03-01T10:00",
    "2025-03-01 23:00:00-05:00",
    " 2025-03-01 ",
]
_EDGE_CASE_VALUES = {
    "store_id": [
        *_MISSING,
        "S2",
        "S2",
        "S3",
        "S4",
        "S5",
        "S1 ",
        "STR-9999",
        "unlisted",
    ],
    "product_id": [*_MISSING, "P2", "P3", "P4", "P5", "P6", "p1", "PRD-999999"],
    "quantity": [*_NUMBERS, "3000000000"],
    "unit_price": _NUMBERS,
    "discount_pct": [*_NUMBERS, "10%", "15", "100", "150"],
    "total_amount": _NUMBERS,
    "order_total": _NUMBERS,
    "payment_method": [*_MISSING, 'Gift "card", \\ split', "x" * 5000],
    "transaction_ts": [*_MISSING, *_VALID_TIMESTAMPS * 4, *_MALFORMED_TIMESTAMPS],
    "order_ts": [*_MISSING, *_VALID_TIMESTAMPS * 4, *_MALFORMED_TIMESTAMPS],
    "customer_id": [*_MISSING, "C2", "C3", "C4", "c1", "顧客"],
    "shipping_region": [*_MISSING, "NaN", "South", "NORTH", " North"],
    "channel": [*_MISSING, "Site"],
    "is_returned": [*_MISSING, "1", "1", "Y", "2"],
    "load_date": [date(2025, 1, 1), date(2025, 2, 24), TUESDAY],
}


def _build_edge_case_sales(build_row, count: int) -> list[dict]:
    """Build rows with edge-case values in ~35% of fields, duplicate IDs, and one hot key on a third of the rows."""
    rng = random.Random(count)
    ids = [*_MISSING, *(f"ID-{i}" for i in range(count))]
    rows = [build_row("ID-0" if i % 3 == 0 else rng.choice(ids)) for i in range(count)]
    for row in rows:
        row |= {
            column: rng.choice(values)
            for column, values in _EDGE_CASE_VALUES.items()
            if column in row and rng.random() < 0.35
        }
    return rows + rows[:10] + [build_row(missing_id) for missing_id in _MISSING]


_RAW_TABLES = {
    "store_sales": _build_edge_case_sales(till_line, 400),
    "online_sales": [
        *_build_edge_case_sales(order, 300),
        order("alone in its load", load_date=WEDNESDAY),
    ],
    "product_catalog": [
        product("P1"),
        product("P1"),
        product("P1", product_name="Teapot", unit_cost="1"),
        product(
            "P2",
            category=" HI-FI & radio",
            product_name='12" "Disc", \\ 🎵',
            unit_cost="0.333",
        ),
        product("P3", category="  ", unit_cost="NaN"),
        product("P4", category=None, sub_category=None, product_name=None),
        product("P5", unit_price="ten"),
        product("P6", category="éCLAIRS\u00a0x", unit_cost="9", launch_date="soon"),
        product("never sold"),
        product(None),
        product(""),
    ],
    "store_master": [
        store("S1"),
        store("S1", store_name="Station", region="West"),
        store("S2", region=" South "),
        store("S3", region="NaN"),
        store("S4", region="  "),
        store("S5", region=None),
        store("idle"),
        store(None),
    ],
}

_MALFORMED_SOURCES = {
    "pos_export_files": [
        export_file(1, "exports/pos/a/store_sales_1.csv", None),
        export_file(2, "exports/pos/a/store_sales_2.csv", ""),
        export_file(3, "exports/pos/a/store_sales_3.csv.tmp", "transaction_id\nstray"),
        export_file(
            4, "exports/pos/a/store_sales_4.csv", '"transaction_id,store_id\nT8,S1\n'
        ),
        export_file(
            5,
            "exports/pos/store_sales.csv",
            '\ufeffstore_id,transaction_id\r\n\r\nS1,T9\r\nS1,"T',
            TUESDAY,
        ),
    ],
    "order_api_pages": [
        page(1, None),
        page(2, '{"orders": [{"order_id": "O9"}'),
        page(3, '{"error": "busy"}'),
    ],
    "catalog_export_files": [
        export_file(
            1, "product_catalog.csv", 'unit_price,product_id\n"4","P""9"\n4,P"8\n'
        )
    ],
}

EDGE_CASE_TABLES = merge_table_rows(
    _RAW_TABLES,
    _MALFORMED_SOURCES,
    build_source_load(
        MONDAY,
        [
            till_line("ID-0", transaction_ts="2025-03-02 09:00:00"),
            till_line("T1", total_amount=None),
            till_line("T1"),
        ],
        [order("ID-0", order_ts="never"), order("O1", quantity=3)],
        [product("P1", category="HOME"), product("P2", unit_price="6.50")],
        [store("S1"), store("S2", region="West")],
    ),
    build_source_load(
        TUESDAY,
        [till_line("T2", store_id="STR-9999"), till_line("T1", total_amount="8")],
        [order("O1")],
    ),
    build_source_load(
        WEDNESDAY,
        orders=[order("O2", product_id="P7")],
        products=[product("P7")],
        stores=[],
    ),
)

_OVERSIZED_AMOUNTS = ["1e17", "1e20", "1e300", "12.50"]
_OVERSIZED_SALES = (
    [
        till_line(
            f"{store_id} {timestamp}",
            store_id=store_id,
            product_id=amount,
            total_amount=amount,
            transaction_ts=timestamp,
        )
        for timestamp, oversized_amount in zip(_VALID_TIMESTAMPS, _OVERSIZED_AMOUNTS)
        for store_id, amount in (("S1", oversized_amount), ("S2", "7.25"))
    ]
    + [till_line("repaired", unit_price="1e20", total_amount=None, customer_id="C2")]
    * 2,
    [
        order(amount, product_id=amount, order_total=amount, is_returned="1")
        for amount in _OVERSIZED_AMOUNTS
    ],
    [
        product(amount, unit_cost=amount, unit_price=amount)
        for amount in _OVERSIZED_AMOUNTS
    ]
    + [product("P1"), product("7.25")],
    [store("S1"), store("S2", region="South")],
)

#: Amounts and costs that overflow decimal types, e.g. when an ID ends up in an amount column.
OVERSIZED_TABLES = merge_table_rows(
    dict(zip(_RAW_TABLES, _OVERSIZED_SALES)),
    build_source_load(MONDAY, *_OVERSIZED_SALES),
)

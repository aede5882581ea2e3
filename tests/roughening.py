"""Build a dirty copy of the sample tables with synthetic bad values, files and API responses."""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stallwise.sources.tables import SCHEMAS
from tests.building import fill_row_defaults, make_delimited_file, workbook

DIRTY_NUMBERS = [
    "",
    " ",
    "-",
    "0",
    "-3",
    "2.5",
    "3,5",
    "\xa07\t",
    "1 200",
    "1,200",
    "1.005",
    "12.",
    ".5",
]
DIRTY_NUMBERS += [
    "1.234,5",
    "1,234.5",
    "1,234,567",
    "12,5 руб.",
    "2e2",
    "+4",
    "--1",
    "٣",
    "NaN",
]
DIRTY_DATES = [
    "",
    "2025-02-30",
    "01.09.2025",
    "2025.8.30 10:00",
    "x2025/8/26y",
    "12025-08-290",
    "1756512000",
]
DIRTY_IDS = [
    "",
    "\xa0",
    "7000000001.0",
    " 7000000001",
    "7.000000001e9",
    "007",
    "A-1",
    'a"b',
    "\U0001f600",
    "Ａ",
]

DIRTY_VALUES_BY_TABLE = {
    "order_lines": {
        "processed_at": DIRTY_DATES,
        "status": ["", "\xa0已取消"],
        "product_id": DIRTY_IDS,
        "seller_code": ["", " Vorvorvor-Grey-0 "],
        "shipment_no": ["", "\xa0"],
        "delivery_cluster": ["", "unmatched"],
        "item_name": ['a;"b"\r\nc', " padded ", "a\rb", "\\", '"', "\U0001f600"],
        "qty": DIRTY_NUMBERS,
        "price": DIRTY_NUMBERS,
        "shipped_amount": DIRTY_NUMBERS,
    },
    "accruals": {
        "accrual_date": DIRTY_DATES,
        "accepted_on": DIRTY_DATES,
        "shipment_or_service": ["", "\xa0"],
        "sku": DIRTY_IDS,
        "total": DIRTY_NUMBERS,
        "logistics": DIRTY_NUMBERS,
        "avg_hours": DIRTY_NUMBERS,
    },
    "products": {
        "product_id": DIRTY_IDS,
        "cost_rub": DIRTY_NUMBERS,
        "cost_rmb": DIRTY_NUMBERS,
        "depth_mm": [0, -5, 9000],
    },
    "stage_stock": {
        "qty": DIRTY_NUMBERS,
        "fnsku": ["OZNOZN7000000001", '"7000000001"OZN'],
    },
    "ad_stats": {
        "stat_date": DIRTY_DATES,
        "sku": DIRTY_IDS,
        "order_count": DIRTY_NUMBERS,
        "money_spent": DIRTY_NUMBERS,
        "extra": [
            "[]",
            '{"SKU":"7000000001"',
            '{"SKU":7000000001,"Orders":2.5,"sku":"x"}',
        ],
    },
    "delivery_hours": {"avg_hours": ["5", "99", "30.9", "-1"]},
}
NON_NULLABLE_COLUMNS = {
    "loaded_at",
    "fetched_at",
    "received_at",
    "sent_at",
    "kind",
    "stage",
    "ad_kind",
}
NON_NULLABLE_COLUMNS |= {
    "file_bytes",
    "file_name",
    "start_row",
    "cluster_name",
    "request",
}

ORDER_HEADER = [
    "ORDER",
    "Tracking ID",
    "processing time",
    "sku",
    "订单号",
    "数量",
    "数量",
]
ORDER_ROW = ["ignored", "s-1", "2025-09-02 10:00", 'co;"de"\r\n', "o-1", "", "9"]
ACCRUAL_HEADER = [
    " дата начисления ",
    "Тип (вид)",
    "Номер отправления",
    "SKU",
    "Наименование",
    "Итого",
]
ACCRUAL_ROW = ["2025-09-03", "Приём платежа", "s-1", 7000000001, " a; b ", -1.5]
UPLOAD_ROWS = [
    ["category", "units", "amount", "", "units"],
    ["é", " 3", "1,5", "NA", "x", "cut"],
    [],
    ["b"],
]

FILES = [
    (
        "orders",
        "aliases.csv",
        make_delimited_file([ORDER_HEADER, ORDER_ROW, ORDER_ROW[:3], ORDER_ROW]),
    ),
    (
        "orders",
        "a b+c%.csv",
        b"\xef\xbb\xbf" + make_delimited_file([ORDER_HEADER, ORDER_ROW])[:-2],
    ),
    (
        "orders",
        "legacy.csv",
        make_delimited_file([ORDER_HEADER, ORDER_ROW], encoding="gbk"),
    ),
    (
        "orders",
        "cut.csv",
        make_delimited_file([ORDER_HEADER]) + b'x;y;2025-09-02;"never closed',
    ),
    (
        "orders",
        "inner.csv",
        make_delimited_file([ORDER_HEADER]) + b'x;5" disk;2025-09-02;a"b;o-2\n',
    ),
    (
        "accruals",
        "book.XLSX",
        workbook(Report=[ACCRUAL_HEADER, ACCRUAL_ROW, [], ACCRUAL_ROW[:2]]),
    ),
    ("accruals", "empty.xlsx", b""),
    ("upload", "latin.txt", make_delimited_file(UPLOAD_ROWS, "|", "latin-1")),
    ("upload", "tabs.csv", make_delimited_file(UPLOAD_ROWS[:2], "\t")),
    ("upload", "after.csv", b'a,b\n"x"y,"1,2"\n3,4'),
    ("upload", "mac.csv", b'a;b\r1;"2\r3"\r'),
    ("upload", "long.txt", ("类;别\n" + "园" * 3000 + ";1;2\n").encode()),
    ("upload", "blank.csv", b"\n \n"),
    ("upload", "notes.pdf", b"a,b\n1,2\n"),
    (
        "upload",
        "wide.xlsx",
        workbook(First=[[None, "b", *[None] * 26, "far"], ["1", "null"], [None]]),
    ),
]

DAY = date(2025, 9, 10)
FIELDS = [
    ("f1", "item", 1),
    ("f2", "qty", 2),
    ("f3", "channel", 3),
    ("f4", "tags", 4),
    ("f5", "due", 5),
]
FIELDS += [("f6", "checked", 7), ("f7", "maker", None)]
RECORDS = {
    "r1": {
        "f1": [None, {"type": "x"}, 'q"\\\n'],
        "qty": "0.00000012",
        "maker": "7 days",
        "tags": [1, 2],
    },
    "r2": {
        "item": {"value": [], "name": "n"},
        "qty": -0.0,
        "checked": "Y ",
        "maker": '{"a": 1}',
    },
    "r3": {
        "due": "1756483200000",
        "channel": ["普快"],
        "tags": ["a", {"text": "b"}],
        "qty": 10**21,
    },
    "r4": {
        "item": [[1]],
        "checked": 0,
        "maker": {"text": ""},
        "other": 1,
        "tags": {"label": True},
    },
}
API_RESPONSES = [
    {
        "kind": "campaign_list",
        "body": [{"id": "", "campaignId": 9, "state": "PAUSED"}, {"id": None}, 5],
    },
    {
        "kind": "campaign_report",
        "subject": "9",
        "date_from": DAY,
        "date_to": date(2025, 9, 9),
        "body": {
            "9": {
                "report": {
                    "rows": [{}, {"date": "1.2.3", "views": 1e21}, {"date": "a.b"}]
                }
            }
        },
    },
    {
        "kind": "product_report",
        "date_from": DAY,
        "body": {"rows": [], "report": {"rows": [{"sku": 1}]}},
    },
    {"kind": "product_report", "date_from": DAY, "body": ""},
    {
        "kind": "product_report",
        "date_from": DAY,
        "body": {
            "rows": [
                {"SKU": "", "sku": 5, "Views": "1e3"},
                {"Orders": 1},
                {"Orders": [1]},
                {},
            ]
        },
    },
    {
        "kind": "field_schema",
        "subject": "odd",
        "body": {
            "items": [{"field_id": i, "field_name": n, "type": t} for i, n, t in FIELDS]
        },
    },
    {"kind": "field_schema", "subject": "odd", "body": {"items": []}},
    {
        "kind": "record_page",
        "subject": "odd",
        "body": {
            "items": [
                {"record_id": key, "fields": value} for key, value in RECORDS.items()
            ]
        },
    },
]
PIVOT_SPECS = {
    "not json": "{",
    "unknown field": json.dumps(
        {"layout": {"rows": ["nothing"], "vals": [{"field": "sku"}]}}
    ),
    "two columns": json.dumps(
        {
            "layout": {
                "rows": ["campaign_state"],
                "cols": ["campaign_state", "ad_kind"],
                "vals": [
                    {"field": "rate", "agg": "max"},
                    {"field": "view_count", "agg": "avg"},
                ],
            },
            "formulas": [{"name": "rate", "expr": "1 + click_count / view_count"}],
            "iferrorAllEnabled": True,
            "iferrorFallback": -7,
        }
    ),
}

EXTRA_ROWS_BY_TABLE = {
    "export_files": [
        {"kind": k, "file_name": name, "file_bytes": data} for k, name, data in FILES
    ],
    "api_responses": API_RESPONSES,
    "pivot_profiles": [
        {"request": "save", "ad_kind": "template", "profile_name": name, "spec": spec}
        for name, spec in PIVOT_SPECS.items()
    ],
}


def write_dirty_copy(source: Path, target: Path, seed: int = 7) -> None:
    """Copy all tables with injected dirty data, shuffled rows and small row groups."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        source_table = pq.read_table(source / f"{name}.parquet")
        rows = source_table.to_pylist()
        if name != "fee_rules":
            rows = _inject_dirty_data(name, rows, rng)
        rng.shuffle(rows)
        dirty_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(dirty_table, target / f"{name}.parquet", row_group_size=3000)


def _inject_dirty_data(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    id_column, *columns = rows[0]
    for row in rows:
        for column in columns:
            draw = rng.random()
            if draw < 0.01 and column not in NON_NULLABLE_COLUMNS:
                row[column] = None
            elif draw < 0.05 and column in DIRTY_VALUES_BY_TABLE.get(table_name, ()):
                row[column] = rng.choice(DIRTY_VALUES_BY_TABLE[table_name][column])
    if table_name == "order_lines":
        for row in rows[::3]:
            row["shipment_no"] = "hot"
    if table_name == "accruals":
        for row in rows[::500]:
            row["shipment_or_service"] = "hot"
    if table_name == "delivery_hours":
        september_first_ms = range(1_756_656_000_000, 1_756_742_400_000)
        rows = [row for row in rows if (row["day_ms"] or 0) not in september_first_ms]
    has_row_ids = table_name not in ("stage_stock", "warehouse_stock")
    duplicates = rng.sample(rows, len(rows) // 20) if has_row_ids else []
    extra_rows = [
        {column: row[column] for column in columns} for row in duplicates
    ] + EXTRA_ROWS_BY_TABLE.get(table_name, [])
    return rows + [
        fill_row_defaults(row, id_column, 10**6 + 700 * n)
        for n, row in enumerate(extra_rows)
    ]

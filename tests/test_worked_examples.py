"""Test the predefined queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from stallwise.plans.finance import queries as finance
from stallwise.plans.finance.corrections import publish_corrections
from stallwise.plans.imports.queries import order_store_compaction
from stallwise.plans.logistics import restatement
from stallwise.plans.logistics.accruals import DELIVERY_CHARGE_TYPE
from stallwise.plans.logistics.queries import shipment_reconciliation
from stallwise.plans.pivots.queries import ad_field_overview, campaign_spend_review
from stallwise.plans.quality.queries import product_key_audit
from stallwise.plans.sales import queries as sales
from stallwise.plans.sales.lines import CANCELLED_STATUS
from stallwise.plans.sheets.queries import sheets_to_purchase_plan
from stallwise.plans.stock import queries as stock
from stallwise.sources.tables import SCHEMAS, SellerData
from tests.building import make_arrow_table
from tests.by_hand.cells import md5
from tests.comparing import assert_same_rows

DAY = date(2025, 9, 1)
FLAT_TARIFF = [
    {
        "rule_kind": "hours",
        "low": 30.0,
        "high": 30.0,
        "coef": 1.0,
        "pct": 0.0,
        "base_fee": 0.0,
    },
    {
        "rule_kind": "volume",
        "low": 0.0,
        "high": 99.0,
        "coef": 0.0,
        "pct": 0.0,
        "base_fee": 10.0,
    },
]
# Timestamps are midnight (UTC+8) on DAY and the following day.
HOURS = [
    {"day_ms": 1_756_656_000_000 + n * 86_400_000, "avg_hours": "30"} for n in range(2)
]


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes each table's rows to Parquet; omitted tables are empty."""

    def write_tables(**tables):
        for name in SCHEMAS:
            pq.write_table(
                make_arrow_table(name, tables.get(name, ())),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


def line(product, day=DAY, qty="1", **cells):
    return {"product_id": product, "processed_at": str(day), "qty": qty, **cells}


def fee(shipment, amount, **cells):
    return {
        "accrual_type": DELIVERY_CHARGE_TYPE,
        "shipment_or_service": shipment,
        "logistics": amount,
        **cells,
    }


def test_accrual_monthly_statement(spark, folder):
    values = [
        ("2025/8/1", f" {DELIVERY_CHARGE_TYPE}", "1", "-1 000,5"),
        ("2025-08-31", "Приём платежа", "1", "0.005"),
        ("2025-08-31", DELIVERY_CHARGE_TYPE.lower(), "1", "7 руб"),
        ("2025.9.1", "Возмещение потери", None, "3"),
        ("01.08.2025", DELIVERY_CHARGE_TYPE, "1", "999"),
    ]
    rows = [
        dict(zip(("accrual_date", "accrual_type", "sku", "total"), row))
        for row in values
    ]
    assert_same_rows(
        finance.accrual_monthly_statement(spark, folder(accruals=rows)),
        [
            ("2025-08", "1", 3, -1000.5, 0.0, 0.01, 0.0, 0.0, 7.0, -993.5),
            ("2025-09", "", 1, 0.0, 0.0, 0.0, 0.0, 3.0, 0.0, 3.0),
        ],
    )


def test_shipment_reconciliation(spark, folder):
    statuses = [
        ("a", None),
        ("a", CANCELLED_STATUS),
        ("b", None),
        ("c", CANCELLED_STATUS),
        ("d", CANCELLED_STATUS),
    ]
    data_dir = folder(
        order_lines=[
            line("1", shipment_no=shipment, status=status, shipped_amount="-12,5")
            for shipment, status in [*statuses, (" ", None)]
        ],
        accruals=[
            fee("a", "-1"),
            fee("a", "2"),
            fee("c", "4"),
            fee("e", "8"),
            fee("", "16"),
        ],
    )
    assert_same_rows(
        shipment_reconciliation(spark, data_dir),
        [
            ("a", 2, 1, 12.5, 2, 3.0, "matched"),
            ("b", 1, 1, 12.5, 0, 0.0, "not_accrued"),
            ("c", 1, 0, 0.0, 1, 4.0, "cancelled_but_accrued"),
            ("d", 1, 0, 0.0, 0, 0.0, "cancelled"),
            ("e", 0, 0, 0.0, 1, 8.0, "unknown_shipment"),
        ],
    )


def test_product_key_audit(spark, folder):
    data_dir = folder(
        products=[{"product_id": "1200"}],
        order_lines=[
            line(product) for product in ("1200", "1200.0", "\xa0", "7", "7.0", "8")
        ],
        ad_stats=[{"ad_kind": "order", "sku": "1.2e3"}, {"ad_kind": "order"}],
        warehouse_stock=[{"sku": 1200}],
        stage_stock=[
            {"stage": "local", "fnsku": code} for code in ('"OZN1200"', "ozn1200")
        ],
    )
    assert_same_rows(
        product_key_audit(spark, data_dir),
        [
            ("order_lines", 1, 1, 1, 3, 2),
            ("accruals", 0, 0, 0, 0, 0),
            ("ad_stats", 1, 0, 1, 0, 0),
            ("warehouse_stock", 0, 1, 0, 0, 0),
            ("stage_stock", 0, 1, 0, 1, 1),
        ],
    )


def test_stock_value(spark, folder):
    data_dir = folder(
        products=[
            {"product_id": "1", "cost_rub": "22.995", "cost_rmb": "1.005"},
            {"product_id": "2"},
        ],
        warehouse_stock=[{"sku": 1, "free_to_sell_amount": 3, "promised_amount": 1}],
        stage_stock=[
            {"stage": "overseas", "fnsku": "OZN1", "qty": "1.9"},
            {"stage": "local", "fnsku": "OZN1", "qty": "2.5"},
        ],
    )
    assert_same_rows(
        stock.stock_value(spark, data_dir), [("1", 10.0, 2.53, 12), ("2", 0.0, 0.0, 0)]
    )


def test_daily_sales_backtest(spark, folder):
    lines = [
        line("1", "2025-06-10", "900"),
        line("1", "2025-09-08", "28"),
        line("2", "2025-09-02"),
    ]
    assert_same_rows(
        sales.daily_sales_backtest(spark, folder(order_lines=lines), [DAY]),
        [
            (DAY, "dynamic", 1, 10.0, 4.0, 6.0),
            (DAY, "weighted", 1, 0.5, 4.0, 3.5),
            (DAY, "last_week", 1, 0.0, 4.0, 4.0),
        ],
    )


def test_cluster_daily_sales(spark, folder):
    lines = [
        line(product, "2025-08-26", "630", delivery_cluster="North") for product in "12"
    ]
    result_df = sales.cluster_daily_sales(spark, folder(order_lines=lines))
    # The averages are 180, 90, 45, 21 and 14; the first three add up to 315.
    dynamic = 102 + 25 + 6
    weighted = 72 + 27 + 6.75 + 2.1 + 0.7
    assert_same_rows(result_df, [("North", "7,14,28", dynamic, weighted)])


def test_order_store_compaction(spark, folder):
    lines = [
        line("1", order_no="o", status="first"),
        line("2", qty="9", order_no="o", shipment_no="", status="second"),
        line("1", order_no="o"),
        line("1", "2025/9/1", order_no="o", status="other spelling"),
    ]
    hashes = [md5(["o", "", day, ""], "\x1f") for day in ("2025-09-01", "2025/9/1")]
    assert_same_rows(
        order_store_compaction(spark, folder(order_lines=lines)),
        [
            (hashes[0], 1, 3, "first", "1", None),
            (hashes[1], 4, 1, "other spelling", "1", "other spelling"),
        ],
    )


def test_stock_snapshot_refresh(spark, folder):
    def make_stock_rows(*cells):
        return [
            dict(zip(("sku", "warehouse_name", "free_to_sell_amount"), row))
            for row in cells
        ]

    page = {
        "result": {"rows": make_stock_rows((1, "ОРЕЛ", 4), (1, " ", 6), (3, "a", None))}
    }
    data_dir = folder(
        warehouse_stock=make_stock_rows(
            (1, " орёл", 2), (1, " орёл", 2), (1, None, 5), (2, "a", 1)
        ),
        api_responses=[{"kind": "stock_page", "body": page}],
    )
    assert_same_rows(
        stock.stock_snapshot_refresh(spark, data_dir),
        [
            (1, "ОРЕЛ", 1, "ОРЕЛ", 4, 4, 0, 0, "same"),
            (1, "", 1, "", 5, 6, 0, 0, "changed"),
            (2, "A", None, None, 1, 0, 0, 0, "removed"),
            (None, None, 3, "A", 0, 0, 0, 0, "added"),
        ],
    )


def test_ad_field_overview(spark, folder):
    documents = [
        {"ad_kind": "order", "sku": sku, "placement": ["a", "b"]} for sku in "2121"
    ]
    result_df = ad_field_overview(spark, folder(ad_stats=documents))
    assert_same_rows(
        result_df.filter("field_name IN ('doc_id', 'sku', 'placement', 'extra')"),
        [
            ("doc_id", "number", 4, 4, ["1", "2", "3"]),
            ("sku", "string", 4, 2, ["1", "2"]),
            ("placement", "string", 4, 1, ["a, b"]),
            ("extra", "string", 0, 0, []),
        ],
    )


def test_late_fee_rewrites_only_its_order_day_partition(spark, folder, tmp_path):
    cutoff = datetime(2025, 9, 8)
    target_path = f"{tmp_path}/costs"
    data_dir = folder(
        order_lines=[
            line("1", shipment_no="a"),
            line("1", "2025-09-02", shipment_no="b"),
        ],
        accruals=[fee("a", "-35", accepted_on="2025-09-02", loaded_at=cutoff)],
        fee_rules=FLAT_TARIFF,
        delivery_hours=HOURS,
    )
    restatement.publish_costs(SellerData(spark, data_dir), target_path, cutoff)
    for _ in range(2):
        costs_table = restatement.restate_costs(
            SellerData(spark, data_dir), target_path, cutoff
        )
        result_df = costs_table.read().select("order_day", "fee", "repriced_lines")
        assert_same_rows(result_df, [(DAY, 35.0, 1), (date(2025, 9, 2), 10.0, 0)])
    assert {path[-10:] for path in costs_table.superseded()} == {str(DAY)}


def test_late_lines_update_daily_totals_and_change_columns(spark, folder, tmp_path):
    cutoff = datetime(2025, 9, 8)
    target_path = f"{tmp_path}/costs"
    late_fields = {"loaded_at": cutoff, "shipped_amount": "60"}
    data_dir = folder(
        order_lines=[
            line("1", shipment_no="a", shipped_amount="30"),
            line("1", qty="2", shipment_no="a", **late_fields),
            line("1", status=CANCELLED_STATUS, **late_fields),
            line("2", **late_fields),
        ],
        accruals=[fee("a", "-35", accepted_on="2025-09-01")],
        fee_rules=FLAT_TARIFF,
        delivery_hours=HOURS,
    )
    restatement.publish_costs(SellerData(spark, data_dir), target_path, cutoff)
    result_df = restatement.restate_costs(
        SellerData(spark, data_dir), target_path, cutoff
    ).read()
    assert_same_rows(
        result_df.select(
            "product_id", "qty", "amount", "fee", *restatement.CHANGE_COLUMN_DEFAULTS
        ),
        [("1", 3, 90.0, 70.0, 1, 35.0, 0), ("2", 1, 60.0, 10.0, 1, 10.0, 0)],
    )


def test_campaign_spend_review(spark, folder):
    columns = (
        "sku",
        "money_spent",
        "orders_money",
        "order_count",
        "view_count",
        "click_count",
    )
    values = [
        ("1", "30", "100", "1", "400", "1"),
        ("1", "20,5", None, "0", None, None),
        ("2", "90", "", "", "0", "4"),
    ]
    rows = [
        dict(zip(columns, row), ad_kind="template", campaign_id="c") for row in values
    ]
    expected_totals = (140.5, 100.0, 2, 110.5, 30.0, 180.5, 40.5, 13, 1)
    assert_same_rows(
        campaign_spend_review(
            spark, folder(ad_stats=[*rows, {"ad_kind": "order", "money_spent": "7"}])
        ),
        [
            (2, "c", "1", 50.5, 100.0, 1, 20.5, 30.0, 90.5, 0.0, 3, 0),
            (2, "c", "2", 90.0, 0.0, 1, 90.0, 0.0, 90.0, 90.0, 0, 1),
            (1, "c", "", *expected_totals),
            (0, "", "", *expected_totals),
        ],
    )

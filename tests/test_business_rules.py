"""Tests for sales velocity, stock, logistics and profit, using cases that can be checked by hand."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

import pytest

from stallwise.errors import InputError
from stallwise.operators.small import create_local_dataframe
from stallwise.plans.logistics import hours
from stallwise.plans.logistics.accruals import DELIVERY_CHARGE_TYPE
from stallwise.plans.sales import speed
from stallwise.plans.stock import levels
from stallwise.sources.tables import SCHEMAS, SellerData
from tests.comparing import assert_same_rows, collect_rows

OLD_DAY = date(2025, 8, 31)
NEW_DAY = date(2025, 9, 1)


def sums(spark, *values):
    schema = ", ".join(
        f"sum_{window} double" for window in speed.WINDOWS[: len(values)]
    )
    return create_local_dataframe(spark, [values], schema)


def line(product, day=NEW_DAY, **cells):
    defaults = {"qty": "1", "shipped_amount": "1000", "delivery_cluster": "North"}
    return {
        "product_id": product,
        "processed_at": f"{day} 23:59:59",
        **defaults,
        **cells,
    }


def product(product_id, depth_mm=113, **cells):
    return {
        "product_id": product_id,
        "depth_mm": depth_mm,
        "width_mm": 100,
        "height_mm": 100,
        **cells,
    }


def fee(shipment, amount):
    defaults = {
        "accrual_type": DELIVERY_CHARGE_TYPE,
        "accepted_on": str(NEW_DAY),
        "avg_hours": "30,5",
    }
    return {"shipment_or_service": shipment, "logistics": amount, **defaults}


@pytest.fixture
def shop(spark, table):
    """Return a factory that builds ``SellerData`` from rows per table; omitted tables are empty."""
    return lambda **rows: SellerData(
        spark, **{n: table(n, *rows.get(n, ())) for n in SCHEMAS}
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ((70, 70, 140, 60, 90), ("7,14,28", 7)),
        ((0, 0, 0, 0, 900), ("90,7,14", 10)),
        ((7, -28, -56, -120, -180), ("7,14,28", 0)),
    ],
)
def test_dynamic_estimate(spark, values, expected):
    estimate_df = speed.with_dynamic_estimate(sums(spark, *values))
    assert collect_rows(estimate_df.select("top_windows", "daily_sales")) == [expected]


def test_weighted_estimate_defaults_weight_to_one_and_skips_missing_windows(spark):
    df = sums(spark, 70, 28)
    assert df.select(speed.weighted_estimate(df, {7: 0.5, 90: 9})).first()[0] == 7


def test_velocity_is_pooled_or_computed_per_seller_code(table):
    lines_df = table(
        "order_lines", line("1", seller_code="a", qty="14"), line("1", qty="7")
    )
    config = speed.VelocityConfig(windows=[7])
    for pooled_over, expected in (
        (["seller_code"], [(3, 21)] * 2),
        ([], [(2, 14), (1, 7)]),
    ):
        summary_df = speed.summarise_sales(
            lines_df, NEW_DAY, pooled_over=pooled_over, rules=config
        )
        assert_same_rows(summary_df.select("daily_sales", "max_daily_sales"), expected)
    with pytest.raises(InputError, match="not a day"):
        speed.summarise_sales(lines_df, ["2025-09-31"])


def test_fractional_quantities_sum_to_whole_units(table):
    lines_df = table("order_lines", *[line("1", qty="0.1")] * 10).coalesce(1)
    assert speed.compute_peak_sales(lines_df, NEW_DAY).first().max_daily_sales == 1


def test_cover_days_are_truncated_before_summing(spark):
    schema = "daily_sales int, shelf_qty int, inbound_qty int, fast_qty int, local_qty double"
    cover_df = levels.with_cover_days(
        create_local_dataframe(spark, [(3, 11, 2, 8, 15.5), (0, 1, 1, 1, 1)], schema)
    )
    assert cover_df.columns[5:] == [
        "shelf_days",
        "inbound_days",
        "fast_days",
        "local_days",
    ]
    assert [row[5:] for row in collect_rows(cover_df)] == [(3, 3, 5, 10), (0, 0, 0, 0)]


@pytest.fixture
def one_product(shop):
    ad_defaults = {"stat_date": "2025/9/1", "sku": "1.0", "order_count": "1"}
    return shop(
        order_lines=[line("1", qty="70", shipped_amount="7000.35", shipment_no="s")],
        accruals=[fee("s", "140")],
        products=[
            product(
                "1", cost_rub="40", fee_rate="0.1", fixed_fee="3", seller_code="code"
            )
        ],
        ad_stats=[
            {
                "ad_kind": "template",
                "money_spent": "0,35",
                "model_count": "5",
                **ad_defaults,
            },
            {
                "ad_kind": "order",
                "money_spent": "70",
                "cpc_money_spent": "35",
                **ad_defaults,
            },
        ],
        warehouse_stock=[{"sku": 1, "free_to_sell_amount": 20}],
        clusters=[{"cluster_name": "North", "safety_days": "10"}],
    )

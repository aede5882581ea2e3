"""Aggregate marketplace charges and credits into a monthly statement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.dates import day_of, format_iso_month
from stallwise.functions.numbers import leading_number, money_sum, round_half_away
from stallwise.functions.text import null_to_empty, trimmed
from stallwise.operators.columns import require_columns, with_computed_columns
from stallwise.plans.logistics.accruals import DELIVERY_CHARGE_TYPE

# Accrual types pivoted into separate columns, mapped to their marketplace labels.
CHARGE_TYPES = {
    "delivery": DELIVERY_CHARGE_TYPE,
    "return": "Обработка возврата",
    "payment": "Приём платежа",
    "storage": "Хранение на складе",
    "compensation": "Возмещение потери",
}


def build_monthly_statement(accruals: DataFrame) -> DataFrame:
    """Sum signed accruals by month and SKU for each charge type, all other types and the net."""
    require_columns(
        accruals, ["accrual_date", "accrual_type", "sku", "total"], "accruals"
    )
    charges = with_computed_columns(
        accruals,
        accrual_month=format_iso_month(day_of("accrual_date")),
        sku=null_to_empty("sku"),
        charge=null_to_empty(trimmed("accrual_type")),
        total=leading_number("total"),
    ).filter("accrual_month IS NOT NULL")
    charge, total = F.col("charge"), F.col("total")
    conditions = {name: charge == label for name, label in CHARGE_TYPES.items()}
    conditions |= {"other": ~charge.isin(*CHARGE_TYPES.values()), "net": F.lit(True)}
    aggregates = [
        round_half_away(money_sum(F.when(condition, total))).alias(f"{name}_sum")
        for name, condition in conditions.items()
    ]
    return charges.groupBy("accrual_month", "sku").agg(
        F.expr("count(*) AS row_count"), *aggregates
    )

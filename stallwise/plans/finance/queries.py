"""Predefined profit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.days import Day, Days
from stallwise.plans.finance import corrections, statement
from stallwise.plans.periods import REPORT_DAYS, TARGET_DAY
from stallwise.sources.tables import SellerData, read_table
from stallwise.workspace import new_folder_path


def accrual_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accrual totals per month and product, with one column per charge type."""
    return statement.build_monthly_statement(read_table(spark, data_dir, "accruals"))

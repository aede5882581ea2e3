"""Predefined product queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.plans.catalog.identity import build_identity_groups
from stallwise.plans.catalog.products import AMOUNT_COLUMNS, build_catalog
from stallwise.sources.tables import read_table


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per product in the manually maintained product list."""
    detail_columns = [
        "seller_code",
        "category",
        *AMOUNT_COLUMNS,
        "litres",
        "light_small",
    ]
    products = build_catalog(read_table(spark, data_dir, "products"), detail_columns)
    return products.select("product_id", "record_no", "listings", *detail_columns)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its identity group, based on shared seller codes."""
    return build_identity_groups(read_table(spark, data_dir, "order_lines"))

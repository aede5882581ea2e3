"""Resolve product identities so that a relisted product keeps its sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.keys import clean_id
from stallwise.functions.text import empty_to_null, trimmed
from stallwise.operators.columns import named, require_columns
from stallwise.operators.components import find_connected_components
from stallwise.operators.joins import salted_join
from stallwise.plans.sales.lines import units
from stallwise.workspace import checkpoint


def build_identity_groups(order_lines: DataFrame) -> DataFrame:
    """Group normalized product IDs into connected components based on shared seller codes.

    Each product is linked only to the minimum product ID for each of its codes. This gives the
    same components as linking all pairs of products, with just one edge per product-code pair.
    """
    require_columns(order_lines, ["product_id", "seller_code", "qty"], "order_lines")
    keys = named(
        product_key=clean_id("product_id"), code=empty_to_null(trimmed("seller_code"))
    )
    raw_pairs = order_lines.groupBy("product_id", "seller_code").agg(
        F.sum(units()).alias("units")
    )
    normalized_pairs = checkpoint(
        raw_pairs.select(*keys, "units").filter("product_key IS NOT NULL")
    )

    product_codes = normalized_pairs.filter("code IS NOT NULL")
    code_owners = product_codes.groupBy("code").agg(F.min("product_key").alias("owner"))
    edges = salted_join(product_codes, code_owners, "code", ["product_key"], "inner")
    components = find_connected_components(
        edges.selectExpr("product_key AS node", "owner AS other")
    )

    # Each code belongs to exactly one group, so count it once, on its owner (minimum product ID).
    contributions = normalized_pairs.selectExpr(
        "product_key", "units", "0L AS codes"
    ).unionByName(
        code_owners.selectExpr("owner AS product_key", "0D AS units", "1L AS codes")
    )
    members = checkpoint(
        contributions.groupBy("product_key")
        .agg(*named(units=F.sum("units"), codes=F.sum("codes")))
        .join(
            components.withColumnRenamed("node", "product_key"), "product_key", "left"
        )
        .withColumn("group_key", F.coalesce("root", "product_key"))
    )
    aggregates = named(
        group_products=F.count("*"),
        group_codes=F.sum("codes"),
        group_units=F.sum("units"),
    )
    group_totals = members.groupBy("group_key").agg(*aggregates)
    return salted_join(
        members, group_totals, "group_key", ["product_key"], "inner"
    ).select("product_key", "group_key", "group_products", "group_codes", "group_units")

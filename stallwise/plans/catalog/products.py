"""Build a typed, deduplicated catalog from the manually maintained product list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.numbers import null_to_zero, plain_number, round_half_away
from stallwise.functions.text import is_filled, null_to_empty
from stallwise.operators.columns import require_columns
from stallwise.operators.dedup import first_per_key
from stallwise.sources.tables import SellerData
from stallwise.workspace import checkpoint

LABEL_COLUMNS = ("category", "product_name", "seller_code")
AMOUNT_COLUMNS = ("list_price", "cost_rub", "cost_rmb", "fee_rate", "fixed_fee")
SIZE_COLUMNS = ("depth_mm", "width_mm", "height_mm")
DETAIL_COLUMNS = (*LABEL_COLUMNS, *AMOUNT_COLUMNS, "litres", "light_small")

# Default volume for products with unknown dimensions.
DEFAULT_LITRES = 1.0


def volume_litres() -> Column:
    """Compute the volume in litres from the three size columns, rounded to two decimals."""
    return round_half_away(F.expr("double(depth_mm) * width_mm * height_mm / 1e6"))


def build_catalog(products: DataFrame, detail_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by non-blank ``product_id``, using only the values of the first listing.

    Returns ``product_id``, ``record_no``, the ``listings`` count and the requested
    ``detail_columns``: any of LABEL_COLUMNS, AMOUNT_COLUMNS, ``litres`` and ``light_small``.
    These are never null. A catalog with all DETAIL_COLUMNS can replace the product list.
    """
    if _is_catalog(products):
        return products.select("product_id", "record_no", *detail_columns, "listings")
    source_columns = [
        column
        for name in detail_columns
        for column in (SIZE_COLUMNS if name == "litres" else [name])
    ]
    require_columns(products, ["record_no", "product_id", *source_columns], "products")
    listings = products.filter(is_filled("product_id")).select(
        "product_id",
        "record_no",
        *[_build_detail_column(name).alias(name) for name in detail_columns],
    )
    return first_per_key(listings, ["product_id"], ["record_no"], listings=F.count("*"))


def get_product_details(
    products: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the catalog with only ``product_id`` and the requested detail columns."""
    return build_catalog(products, detail_columns).select("product_id", *detail_columns)


def with_materialized_catalog(data: SellerData) -> SellerData:
    """Return ``data`` with a checkpointed catalog, for jobs that read it several times."""
    if _is_catalog(data["products"]):
        return data
    return data.replacing(
        products=checkpoint(build_catalog(data["products"], DETAIL_COLUMNS))
    )


def with_measured_litres(products: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the catalog with ``litres`` replaced by the fetched volumes in ``sizes``."""
    volumes = sizes.filter("litres > 0").selectExpr(
        "string(sku) AS product_id", "litres"
    )
    catalog = build_catalog(products, DETAIL_COLUMNS).drop("litres")
    return catalog.join(volumes, "product_id", "left").fillna(
        {"litres": DEFAULT_LITRES}
    )


def _is_catalog(products: DataFrame) -> bool:
    return "listings" in products.columns


def _build_detail_column(name: str) -> Column:
    if name in AMOUNT_COLUMNS:
        return null_to_zero(plain_number(name))
    if name == "litres":
        litres = volume_litres()
        return F.when(litres > 0, litres).otherwise(DEFAULT_LITRES)
    if name == "light_small":
        return F.coalesce(name, F.lit(False))
    return null_to_empty(name)

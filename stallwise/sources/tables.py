"""The seller's source tables: one Parquet file or folder each, holding raw exported values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.errors import InputError
from stallwise.sinks.tables import open_table

SCHEMAS = {
    "order_lines": """
        line_id bigint, loaded_at timestamp_ntz, order_no string, shipment_no string,
        processed_at string, status string, product_id string, seller_code string,
        item_name string, delivery_cluster string, qty string, price string,
        shipped_amount string""",
    "accruals": """
        accrual_id bigint, loaded_at timestamp_ntz, accrual_date string, accrual_type string,
        shipment_or_service string, accepted_on string, sku string, item_name string,
        total string, logistics string, avg_hours string""",
    "products": """
        record_no bigint, product_id string, seller_code string, category string,
        product_name string, list_price string, cost_rub string, cost_rmb string,
        fee_rate string, fixed_fee string, depth_mm int, width_mm int, height_mm int,
        light_small boolean""",
    "warehouse_stock": """
        sku bigint, warehouse_name string, item_code string, item_name string,
        promised_amount int, free_to_sell_amount int, reserved_amount int""",
    "stage_stock": "record_id string, stage string, fnsku string, channel string, qty string",
    "ad_stats": """
        doc_id bigint, ad_kind string, stat_date string, sku string, category string,
        campaign_id string, campaign_title string, campaign_state string,
        placement array<string>, view_count string, click_count string, order_count string,
        orders_money string, money_spent string, model_count string, models_money string,
        cpc_order_count string, cpc_orders_money string, cpc_money_spent string, extra string""",
    "api_responses": """
        response_id bigint, fetched_at timestamp_ntz, kind string, subject string,
        date_from date, date_to date, body string""",
    "export_files": """
        file_id bigint, received_at timestamp_ntz, kind string, file_name string, sheet string,
        start_row int, file_bytes binary""",
    "clusters": """
        cluster_id bigint, cluster_name string, cluster_label string, safety_days string,
        logistic_clusters array<struct<warehouses: array<struct<name: string>>>>""",
    "fee_rules": """
        rule_no bigint, rule_kind string, low double, high double, coef double, pct double,
        base_fee double""",
    "delivery_hours": "entry_no bigint, day_ms bigint, avg_hours string",
    "pivot_profiles": """
        event_no bigint, sent_at timestamp_ntz, request string, ad_kind string,
        profile_name string, spec string""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ingested table at ``<folder>/<name>``, falling back to ``<name>.parquet``."""
    table = open_table(spark, f"{folder}/{name}")
    if table.exists():
        return table.read_with_periods()
    return spark.read.parquet(f"{folder}/{name}.parquet")


class SellerData:
    """Catalog of the tables available to a job, keyed by name.

    DataFrames passed by keyword are used as is. Any other table is read from ``folder`` on
    first access.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **frames: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._frames = frames

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self.names():
                raise InputError(
                    f"{name!r} is not an allowed source; use one of {self.names()}"
                )
            self._frames[name] = read_table(self.spark, self._folder, name)
        return self._frames[name]

    def names(self) -> list[str]:
        """Return the sorted names of the available sources."""
        return sorted({*self._frames, *(SCHEMAS if self._folder else ())})

    def register(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame, such as an upload, by name for use in filters, pivots and SQL."""
        self._frames[name] = df

    def replacing(self, **overrides: DataFrame) -> SellerData:
        """Return a copy in which the given DataFrames override sources of the same name."""
        return SellerData(self.spark, self._folder, **(self._frames | overrides))

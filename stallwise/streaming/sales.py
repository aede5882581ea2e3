"""Maintain daily sales aggregates from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallwise.operators.dedup import last_per_key
from stallwise.plans.sales.daily import count_daily_arrivals
from stallwise.sinks.tables import BY_DAY, SnapshotTable
from stallwise.streaming.runs import StreamRun
from stallwise.workspace import checkpoint


def get_daily_sales_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the daily sales table, which has one row per order day and product."""
    return SnapshotTable(spark, path, day="order_day", grain=BY_DAY)


def track_daily_sales(
    spark: SparkSession, source: str, target: str, run: StreamRun
) -> StreamingQuery:
    """Upsert the running daily totals of all received order lines into the table at ``target``.

    The totals are kept in Spark's state store, one entry per day and product. There is no
    watermark, because late lines must always be counted. Each batch writes totals rather than
    increments, so replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        table = get_daily_sales_table(batch_df.sparkSession, target)
        updates_df = checkpoint(batch_df)
        existing_df = table.read_touched(updates_df).withColumn("is_new", F.lit(False))
        combined_df = existing_df.unionByName(
            updates_df.withColumn("is_new", F.lit(True))
        )
        latest_df = last_per_key(combined_df, ["order_day", "product_id"], ["is_new"])
        table.replace_periods(latest_df.drop("is_new"))

    totals_df = count_daily_arrivals(run.watch_table(spark, source, "order_lines"))
    return run.each_batch(totals_df, upsert_batch, mode="update")

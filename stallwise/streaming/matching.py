"""Join streaming order lines to their delivery accruals.

Files can arrive out of order, and a watermark would drop late rows. Incoming rows are therefore
stored in a table partitioned by load day instead of in stream state, and each batch is joined to
the surrounding days. No match is lost, regardless of delay or batch size.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallwise.functions.text import is_filled
from stallwise.operators.joins import salted_join
from stallwise.operators.small import create_local_dataframe
from stallwise.plans.logistics.accruals import get_booked_fees
from stallwise.plans.sales.lines import is_not_cancelled
from stallwise.sinks.commits import require_target
from stallwise.sinks.tables import BY_DAY, AppendTable
from stallwise.streaming.runs import StreamRun
from stallwise.workspace import checkpoint

PAIRS_SCHEMA = """
    line_id bigint, accrual_id bigint, shipment_no string, accrued double, wait_days int"""


def match_accruals(
    spark: SparkSession,
    lines_source: str,
    accruals_source: str,
    target: str,
    run: StreamRun,
    within_hours: int = 336,
) -> StreamingQuery:
    """Join non-cancelled order lines to delivery accruals by shipment and append the pairs.

    Both sides must be loaded at most ``within_hours`` apart. Each pair is written once, even if a
    batch is replayed. Skewed shipment keys are detected and salted separately for every batch.
    """

    def load_batch(batch_df: DataFrame) -> None:
        session = batch_df.sparkSession
        new_df = checkpoint(batch_df)
        arrivals_table = AppendTable(
            session, f"{run.progress}/arrivals", "loaded_at", BY_DAY
        )
        batch_days = arrivals_table.periods_in(new_df)
        day_offsets = range(-(within_hours // 24) - 1, within_hours // 24 + 2)
        window_days = {
            str(date.fromisoformat(day) + timedelta(n))
            for day in batch_days
            for n in day_offsets
        }
        history_df = arrivals_table.read(window_days, like=new_df)
        pairs_df = _join_new_pairs(new_df, history_df, within_hours)
        _get_pair_table(session, target).insert_if_absent(
            pairs_df, "pair", ["line_id"], window_days
        )
        arrivals_table.insert_if_absent(new_df, "arrival", ["loaded_at"], batch_days)

    require_target(target)
    common_columns = ["shipment_no", "loaded_at"]
    active_df = run.watch_table(spark, lines_source, "order_lines").filter(
        is_not_cancelled()
    )
    lines_df = active_df.selectExpr(
        "'line ' || line_id AS arrival", "line_id", *common_columns
    )
    booked_df = get_booked_fees(run.watch_table(spark, accruals_source, "accruals"))
    fees_df = booked_df.selectExpr(
        "'fee ' || accrual_id AS arrival", "accrual_id", "accrued", *common_columns
    )
    combined_df = lines_df.filter(is_filled("shipment_no")).unionByName(
        fees_df, allowMissingColumns=True
    )
    return run.each_batch(combined_df.filter("loaded_at IS NOT NULL"), load_batch)


def read_matched_pairs(spark: SparkSession, target: str) -> DataFrame:
    """Read the pairs written by :func:`match_accruals`."""
    return _get_pair_table(spark, target).read(
        like=create_local_dataframe(spark, [], PAIRS_SCHEMA)
    )


def _get_pair_table(spark: SparkSession, target: str) -> AppendTable:
    return AppendTable(spark, target, "line_loaded_at", BY_DAY)


def _join_new_pairs(
    new_df: DataFrame, history_df: DataFrame, within_hours: int
) -> DataFrame:
    """Return the matched pairs that have at least one side in ``new_df``."""
    related_df = history_df.join(
        new_df.select("shipment_no").distinct(), "shipment_no", "semi"
    )
    combined_df = checkpoint(
        new_df.withColumn("is_new", F.lit(True)).unionByName(
            related_df, allowMissingColumns=True
        )
    )
    lines_df = combined_df.filter("line_id IS NOT NULL").selectExpr(
        "line_id", "shipment_no", "loaded_at AS line_loaded_at", "is_new AS line_is_new"
    )
    fees_df = combined_df.filter("accrual_id IS NOT NULL").drop("line_id")
    is_within_window = (
        f"abs(loaded_at - line_loaded_at) <= INTERVAL {within_hours} HOURS"
    )
    return (
        salted_join(lines_df, fees_df, "shipment_no", ["line_id"], "inner")
        .filter(f"(is_new OR line_is_new) AND {is_within_window}")
        .selectExpr(
            "line_id",
            "accrual_id",
            "shipment_no",
            "accrued",
            "datediff(date(loaded_at), date(line_loaded_at)) AS wait_days",
            "line_loaded_at",
            "concat_ws(' ', line_id, accrual_id) AS pair",
        )
    )

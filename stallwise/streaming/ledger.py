"""Book streamed accruals exactly once and update a daily ledger after every batch.

The target holds three tables: ``accruals``, ``ledger`` and ``on_time`` (hashes that arrived on
time at least once). Each batch writes to them in sequence and tags its rows with a batch key.
A batch replayed after a restart finds its earlier rows by that key and finishes the other writes.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallwise.functions.dates import day_of
from stallwise.functions.numbers import leading_number, money_sum, null_to_zero
from stallwise.functions.text import null_to_empty, trimmed
from stallwise.operators.columns import named
from stallwise.operators.small import create_local_dataframe
from stallwise.plans.imports import loading
from stallwise.plans.imports.layouts import ACCRUALS
from stallwise.plans.imports.parsing import ROW_HASH_COLUMN
from stallwise.sinks.commits import require_target
from stallwise.sinks.tables import BY_DAY, BY_MONTH, AppendTable, SnapshotTable
from stallwise.streaming.repeats import (
    DEFAULT_STATE_RETENTION,
    DeduplicationBatch,
    StreamDeduplicator,
)
from stallwise.streaming.runs import StreamRun

# A row is late if it is loaded more than this many days after its accrual day.
LATE_AFTER_DAYS = 7

LEDGER_SCHEMA = """
    accrual_day date, accrual_type string, rows_read bigint, booked bigint, booked_total double,
    late_rows bigint, late_booked bigint"""

_BATCH_COLUMN = "booked_by"


def get_accrual_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of booked accruals, which has the same format as an imported table."""
    return loading.export_table(spark, f"{require_target(target)}/accruals", ACCRUALS)


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Read row counts, distinct booked counts and totals, and late counts by accrual day and type.

    ``late_booked`` counts the accruals for which only late rows have arrived.
    """
    return _get_ledger_table(spark, target).read(
        like=create_local_dataframe(spark, [], LEDGER_SCHEMA)
    )


def book_accruals(
    spark: SparkSession,
    source: str,
    target: str,
    run: StreamRun,
    memory: timedelta = DEFAULT_STATE_RETENTION,
) -> StreamingQuery:
    """Book each incoming accrual with a new hash. Batch size and order do not affect the result.

    Duplicates within the ``memory`` retention window are detected from stream state. Other rows
    are checked against the stored hashes for their days, filtered to likely matches at the scan.
    """
    delay_days = F.datediff(
        F.col("loaded_at").cast("date"), day_of(ACCRUALS.day_column)
    )
    accruals_df = loading.to_stored_schema(
        run.watch_table(spark, source, "accruals"), ACCRUALS
    )
    flagged_df = accruals_df.withColumn(
        "is_late", null_to_zero(delay_days) > LATE_AFTER_DAYS
    )
    deduplicator = StreamDeduplicator(
        [ROW_HASH_COLUMN, "is_late"], "loaded_at", run.progress, memory
    )
    stream_id = run.identity(spark)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        _process_batch(
            deduplicator.sort_out(batch_df),
            f"{stream_id}-{batch_id}",
            require_target(target),
        )

    return run.each_numbered_batch(deduplicator.watch(flagged_df), load_batch)


def _process_batch(batch: DeduplicationBatch, batch_key: str, target: str) -> None:
    spark = batch.rows.sparkSession
    day = day_of(ACCRUALS.day_column)
    accrual_table = get_accrual_table(spark, target)
    on_time_table = AppendTable(spark, f"{target}/on_time", day, BY_DAY)
    periods = accrual_table.periods_in(batch.rows)

    tagged_df = batch.in_doubt.withColumn(_BATCH_COLUMN, F.lit(batch_key))
    on_time_df = tagged_df.filter("NOT is_late").select(
        ROW_HASH_COLUMN, "accrual_date", "accrual_type", _BATCH_COLUMN
    )
    loading.insert_new_rows(accrual_table, tagged_df.drop("is_late"), ACCRUALS, periods)
    on_time_table.insert_if_absent(
        on_time_df, ROW_HASH_COLUMN, [_BATCH_COLUMN], periods, screen=True
    )

    def build_delta(df: DataFrame, **metrics: Column) -> DataFrame:
        accrual_type = null_to_empty(trimmed("accrual_type"))
        return df.select(*named(accrual_day=day, accrual_type=accrual_type, **metrics))

    # An accrual counts as late from when it is booked until its first on-time row arrives.
    is_current_batch = F.col(_BATCH_COLUMN) == batch_key
    one = F.lit(1)
    booked_df = accrual_table.read(periods, like=tagged_df).filter(is_current_batch)
    deltas = [
        build_delta(batch.rows, rows_read=one, late_rows=F.col("is_late").cast("int")),
        build_delta(
            booked_df, booked=one, booked_total=leading_number("total"), late_booked=one
        ),
        build_delta(
            on_time_table.read(periods, like=on_time_df).filter(is_current_batch),
            late_booked=-one,
        ),
    ]
    _update_ledger(
        _get_ledger_table(spark, target),
        deltas,
        {period[:BY_MONTH] for period in periods},
        batch_key,
    )


def _update_ledger(
    ledger: SnapshotTable,
    deltas: list[DataFrame],
    months: Collection[str],
    batch_key: str,
) -> None:
    """Apply the deltas to the ledger's given months, unless this batch was already applied."""
    template_df = create_local_dataframe(
        ledger.spark, [], f"{LEDGER_SCHEMA}, {_BATCH_COLUMN} string"
    )
    ledger_df = ledger.read(months, like=template_df)
    if not ledger_df.filter(F.col(_BATCH_COLUMN) == batch_key).isEmpty():
        return
    for delta_df in deltas:
        ledger_df = ledger_df.unionByName(delta_df, allowMissingColumns=True)
    day_column, type_column, *metric_columns, _ = template_df.columns
    sums = [
        money_sum(c) if c == "booked_total" else null_to_zero(F.sum(c))
        for c in metric_columns
    ]
    ledger.replace_periods(
        ledger_df.groupBy(day_column, type_column)
        .agg(*sums, F.lit(batch_key))
        .toDF(*template_df.columns)
    )


def _get_ledger_table(spark: SparkSession, target: str) -> SnapshotTable:
    return SnapshotTable(
        spark, f"{require_target(target)}/ledger", "accrual_day", BY_MONTH
    )

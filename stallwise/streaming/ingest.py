"""Streaming ingestion that uses the same tables and rules as the batch imports.

Rows are ultimately deduplicated against the target table, so duplicates are detected after any
delay and late rows are never dropped.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallwise.operators.days import ALL_DAYS, DaySelection
from stallwise.plans.ads.product_reports import load_product_reports
from stallwise.plans.imports import loading
from stallwise.plans.imports.layouts import ORDERS, ExportLayout
from stallwise.plans.imports.parsing import ROW_HASH_COLUMN
from stallwise.sources.files import Inbox, watch_folder
from stallwise.streaming.repeats import DEFAULT_STATE_RETENTION, StreamDeduplicator
from stallwise.streaming.runs import StreamRun


def ingest_order_lines(
    spark: SparkSession,
    source: str,
    target: str,
    run: StreamRun,
    memory: timedelta = DEFAULT_STATE_RETENTION,
) -> StreamingQuery:
    """Insert incoming order lines whose hash is not yet in the order table at ``target``.

    Duplicates loaded within the ``memory`` retention window are dropped without a table lookup.
    """
    deduplicator = StreamDeduplicator(
        [ROW_HASH_COLUMN], "loaded_at", run.progress, memory
    )

    def load_batch(batch_df: DataFrame) -> None:
        table = loading.export_table(batch_df.sparkSession, target, ORDERS)
        loading.insert_new_rows(table, deduplicator.only_in_doubt(batch_df), ORDERS)

    lines_df = loading.to_stored_schema(
        run.watch_table(spark, source, "order_lines"), ORDERS
    )
    return run.each_batch(deduplicator.watch(lines_df), load_batch)


def ingest_export_files(
    spark: SparkSession,
    source: str,
    target: str,
    run: StreamRun,
    layout: ExportLayout,
    days: DaySelection = ALL_DAYS,
    sheet: str | int | None = None,
) -> StreamingQuery:
    """Import export files as they arrive, recording rejections in the table's ``rejected`` notes.

    The stream carries only the URIs of new files, at most ``files_per_batch`` per batch, and each
    batch reads only those files. Empty and hidden files are listed in the first batch of each run.
    """
    batch_counter = count()

    def load_batch(batch_df: DataFrame) -> None:
        if new_uris := [row.uri for row in batch_df.collect()]:
            inbox = Inbox(batch_df.sparkSession, source, sheet, only=new_uris)
            loading.import_inbox(
                inbox, target, layout, days, list_passed_over=next(batch_counter) == 0
            )

    return run.each_batch(watch_folder(spark, source, run.files_per_batch), load_batch)


def upsert_product_reports(
    spark: SparkSession, source: str, target: str, run: StreamRun
) -> StreamingQuery:
    """Upsert incoming product reports, keeping the latest response regardless of batch order."""
    responses_df = run.watch_table(spark, source, "api_responses")
    return run.each_batch(
        responses_df, lambda batch_df: load_product_reports(batch_df, target)
    )

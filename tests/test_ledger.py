"""Tests for accrual ledger consistency across batches and failures, and dedup state eviction."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stallwise.sinks.tables import SnapshotTable
from stallwise.sources.tables import read_table
from stallwise.streaming.ledger import get_accrual_table, book_accruals, read_ledger
from stallwise.streaming.repeats import StreamDeduplicator
from stallwise.streaming.runs import StreamRun
from tests.by_hand.cells import read_stored_rows
from tests.by_hand.histories import accrual_ledger
from tests.comparing import assert_same_rows
from tests.test_streaming import simulate_crash_before_commit


@pytest.fixture
def places(tmp_path):
    run = StreamRun(f"{tmp_path}/progress", state_partitions=2)
    return f"{tmp_path}/inbox", f"{tmp_path}/books", run


def loaded(day_offset, **fields):
    return {"loaded_at": datetime(2025, 6, 1) + timedelta(day_offset), **fields}


def test_ledger_from_out_of_order_batches_matches_full_recompute(
    spark, rough_dir, places
):
    accruals_df = read_table(spark, rough_dir, "accruals")
    for batch_filter in ("loaded_at >= '2025-07-20'", "loaded_at < '2025-07-20'"):
        accruals_df.filter(batch_filter).write.parquet(places[0], mode="append")
        book_accruals(spark, *places).awaitTermination()
    expected = accrual_ledger(read_stored_rows(rough_dir, "accruals"))
    assert_same_rows(read_ledger(spark, places[1]), expected)
    assert get_accrual_table(spark, places[1]).read().count() == sum(
        row[3] for row in expected
    )


def test_table_and_ledger_are_consistent_after_crash_recovery(
    spark, table, places, tmp_path, monkeypatch
):
    def write_batch(*rows):
        defaults = {
            "accrual_date": "2025-06-01",
            "accrual_type": " fee ",
            "total": "-1,5",
        }
        table("accruals", *[defaults | row for row in rows]).write.parquet(
            places[0], mode="append"
        )

    def simulate_failure(*_):
        raise InterruptedError

    write_batch(
        loaded(8, sku="late first"),
        loaded(8, sku="only late"),
        loaded(9, sku="only late"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "replace_periods", simulate_failure)
        book_accruals(spark, *places).awaitTermination()
    write_batch(
        loaded(7, sku="late first"), loaded(90, accrual_date="soon", accrual_type=None)
    )
    book_accruals(spark, *places).awaitTermination()
    simulate_crash_before_commit(tmp_path)
    uri_checkpoint_run = StreamRun(f"file://{tmp_path}/progress/")
    book_accruals(spark, *places[:2], uri_checkpoint_run).awaitTermination()
    expected = [
        (date(2025, 6, 1), "fee", 4, 2, -3.0, 3, 1),
        (None, "", 1, 1, -1.5, 0, 0),
    ]
    assert_same_rows(read_ledger(spark, places[1]), expected)
    assert get_accrual_table(spark, places[1]).read().count() == 3


def test_watermark_evicts_state_and_late_rows_remain_insert_candidates(
    spark, table, places
):
    input_batches = [
        [loaded(0, sku=sku) for sku in "aabcde"],
        [loaded(1, sku="a"), loaded(50, sku="f")],
        [loaded(51, sku="f")],
        [
            loaded(2, sku="behind"),
            loaded(52, sku="a"),
            {"loaded_at": None, "sku": "untimed"},
        ],
    ]
    for rows in input_batches:
        table("accruals", *rows).coalesce(1).write.parquet(places[0], mode="append")
    run = StreamRun(places[2].progress, files_per_batch=1, state_partitions=2)
    deduplicator = StreamDeduplicator(["sku"], "loaded_at", run.progress, timedelta(5))
    batch_results = []

    def process_batch(batch_df):
        batch = deduplicator.sort_out(batch_df)
        batch_results.append(
            (batch.rows.count(), sorted(row.sku for row in batch.in_doubt.collect()))
        )

    query = run.each_batch(
        deduplicator.watch(run.watch_table(spark, places[0], "accruals")), process_batch
    )
    query.awaitTermination()
    assert batch_results == [
        (6, [*"abcde"]),
        (2, ["f"]),
        (1, []),
        (3, ["a", "behind", "untimed"]),
    ]
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [metrics.numRowsTotal for metrics in state_metrics] == [5, 6, 1, 2]
    assert state_metrics[-1].numRowsDroppedByWatermark == 2


def test_known_duplicate_is_dropped_but_advances_watermark(spark, table, places):
    for day, skus in ((10, "aab"), (14, "a"), (8, "c")):
        rows = [loaded(day, sku=sku) for sku in skus]
        table("accruals", *rows).coalesce(1).write.parquet(places[0], mode="append")
    run = StreamRun(places[2].progress, files_per_batch=1, state_partitions=2)
    deduplicator = StreamDeduplicator(["sku"], "loaded_at", run.progress, timedelta(5))
    batch_results = []

    def process_batch(batch_df):
        batch_results.append(
            sorted(row.sku for row in deduplicator.only_in_doubt(batch_df).collect())
        )

    stream_df = deduplicator.watch(run.watch_table(spark, places[0], "accruals"))
    run.each_batch(stream_df, process_batch).awaitTermination()
    assert batch_results == [["a", "b"], [], ["c"]]

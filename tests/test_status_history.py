"""Tests for status histories built from stored order lines and successive exports."""

from __future__ import annotations

import random
from datetime import datetime
from urllib.parse import quote

import pytest

from stallwise.operators.small import create_local_dataframe
from stallwise.operators.versions import versions
from stallwise.plans.imports.status_history import StatusHistory
from stallwise.sinks.tables import SnapshotTable
from stallwise.sources.files import Inbox
from stallwise.sources.tables import read_table
from tests.building import make_delimited_file
from tests.by_hand import histories
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows, collect_rows


def write_to_inbox(inbox, *files):
    for file in files:
        folder = inbox / f"received_at={quote(file['received_at'].isoformat())}"
        folder.mkdir(exist_ok=True)
        (folder / f"{file['file_id']}_orders.csv").write_bytes(file["file_bytes"])


def test_detects_consecutive_runs_across_partitions_of_hot_key(spark):
    rng = random.Random(8)
    keys = rng.choices(["hot", "steady", None, *"abc"], [50, 30, 5, 1, 1, 1], k=3000)
    values = [
        "x" if key == "steady" else rng.choice(["x", "x", "x", "y", None])
        for key in keys
    ]
    rows = [(key, value, n // 3, n) for n, (key, value) in enumerate(zip(keys, values))]
    df = create_local_dataframe(
        spark, rows, "key string, value string, time int, tie int"
    )
    expected = [
        (key, *run)
        for key in set(keys)
        for run in histories.consecutive_runs([r[1:3] for r in rows if r[0] == key])
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same_rows(versions(df, ["key"], "value", "time", ["tie"]), expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_out_of_order_files_produce_complete_history(spark, small_dir, inbox, tmp_path):
    exports = read_stored_rows(small_dir, "export_files", kind="orders")
    history = StatusHistory(spark, f"{tmp_path}/statuses")
    history.start(read_table(spark, small_dir, "order_lines"))
    for batch in (exports[len(exports) // 2 :], exports):
        write_to_inbox(inbox, *batch)
        history.update(Inbox(spark, str(inbox)))
    expected = histories.status_versions(
        read_stored_rows(small_dir, "order_lines"), exports
    )
    assert max(row[1] for row in expected) > 1
    assert_same_rows(history.read().drop("order_day"), expected)


def test_interrupted_update_completes_on_next_run(
    spark, table, inbox, tmp_path, monkeypatch
):
    def make_export(
        file_id,
        day,
        *statuses,
        header=("订单号码", "发货号码", "正在处理中", "货号", "状态"),
    ):
        data = make_delimited_file(
            [header, *(["o", "", "", "", status] for status in statuses)]
        )
        return {
            "file_id": file_id,
            "received_at": datetime(2025, 9, day, 6),
            "file_bytes": data,
        }

    def raise_interrupted(*_):
        raise InterruptedError

    def collect_history():
        validity_exprs = ["day(valid_from)", "day(valid_to)"]
        return sorted(
            collect_rows(
                history.read().selectExpr(
                    "version_no", "status", *validity_exprs, "sightings"
                )
            )
        )

    history = StatusHistory(spark, f"{tmp_path}/t")
    lines = [{"order_no": "o", "status": "sent"}]
    history.start(table("order_lines", *lines))
    write_to_inbox(
        inbox,
        make_export(1, 3, "sent"),
        make_export(2, 1, " sent", "", "lost"),
        make_export(3, 2, header="ab"),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "replace_periods", raise_interrupted)
        history.update(Inbox(spark, str(inbox)))
    assert collect_history() == [(1, "sent", 1, None, 1)]

    next(inbox.glob("*/3_*")).unlink()
    history.update(Inbox(spark, str(inbox)))
    history.start(table("order_lines", *lines))
    assert collect_history() == [
        (1, "sent", 1, 1, 2),
        (2, "lost", 1, 3, 1),
        (3, "sent", 3, None, 1),
    ]
    assert [row.file_id for row in history.rejected().collect()] == [3]


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("stallwise.operators.versions.ROWS_PER_SLICE", 25)
    df = spark.range(1000).selectExpr(
        "nullif(id % 2, 0) key", "id DIV 400 AS value", "id time"
    )
    versions_df = versions(df, ["key"], "value", "time")
    assert versions_df.rdd.getNumPartitions() >= 40
    expected = [
        (
            offset or None,
            n + 1,
            n,
            400 * n + offset,
            400 * (n + 1) + offset if n < 2 else None,
            count,
        )
        for offset in (0, 1)
        for n, count in enumerate([200, 200, 100])
    ]
    assert_same_rows(versions_df, expected)

"""Tests for table and export sinks, with a focus on consistency after interrupted writes."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.operators.small import create_local_dataframe
from stallwise.sinks import exports
from stallwise.sinks.commits import SUCCESS_MARKER_OPTIONS
from stallwise.sinks.tables import AppendTable, InsertCounts, SnapshotTable
from stallwise.workspace import get_shared_folder
from tests.comparing import assert_same_rows, read_export_lines

JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)


def make_dated_df(spark, *rows):
    return create_local_dataframe(spark, rows, "day date, key string, value int")


def test_insert_if_absent_keeps_first_row_per_key_and_reports_counts(spark, tmp_path):
    table = AppendTable(spark, tmp_path, day="day")
    df = make_dated_df(
        spark, (JULY, "a", 2), (JULY, "a", 1), (None, "b", 3), (JULY, None, 4)
    )
    assert table.insert_if_absent(df, "key", ["value"]) == InsertCounts(
        4, 3, 2, 0, 3, 2
    )
    assert table.insert_if_absent(df, "key", ["value"]) == InsertCounts(
        4, 3, 2, 2, 0, 0
    )
    assert table.insert_if_absent(df.limit(0), "key", None) == InsertCounts(
        0, 0, 0, 0, 0, 0
    )
    assert_same_rows(table.read(), [(JULY, "a", 1), (None, "b", 3)])


def test_serial_ids_increase_across_writes(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    for row_count in (20, 20, 40):
        table.insert_if_absent(
            spark.range(row_count).toDF("key"), "key", None, serial="id"
        )
    ids = dict(table.read().select("key", "id").collect())
    assert len(set(ids.values())) == 40
    assert max(ids[key] for key in range(20)) < min(ids[key] for key in range(20, 40))


def test_write_without_success_marker_is_ignored_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, tmp_path, day="day")
    df = make_dated_df(spark, (JULY, "a", 1), (AUGUST, "b", 2))
    table.insert_if_absent(df.limit(1), "key", None)
    table.insert_if_absent(df, "key", None, notes={"log": spark.range(1)})
    (tmp_path / "commit=0000000002" / "_SUCCESS").unlink()
    assert table.read().count() == 1 and table.notes("log", "id bigint").isEmpty()
    assert table.insert_if_absent(df, "key", None).inserted == 1
    assert_same_rows(table.read(), [(JULY, "a", 1), (AUGUST, "b", 2)])


def test_success_marker_is_written_when_disabled_in_cluster_config(spark, tmp_path):
    (config_key,) = SUCCESS_MARKER_OPTIONS
    spark.conf.set(config_key, "false")
    try:
        AppendTable(spark, tmp_path).append(spark.range(2))
    finally:
        spark.conf.unset(config_key)
    assert AppendTable(spark, tmp_path).read().count() == 2


def test_failed_partition_overwrite_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, day="day")
    table.replace_periods(make_dated_df(spark, (JULY, "a", 1), (AUGUST, "b", 2)))
    original_df = table.read()
    with pytest.raises(Exception, match="power cut"):
        table.replace_periods(
            original_df.withColumn("value", F.raise_error("power cut").cast("int"))
        )
    assert_same_rows(table.read(), [(JULY, "a", 1), (AUGUST, "b", 2)])

    table.replace_periods(make_dated_df(spark, (AUGUST, "c", 3)))
    assert_same_rows(table.read(), [(JULY, "a", 1), (AUGUST, "c", 3)])
    assert_same_rows(original_df, [(JULY, "a", 1), (AUGUST, "b", 2)])
    assert [path[-39:] for path in table.superseded()] == [
        "commit=0000000001/stored_period=2025-08"
    ]


def test_reads_only_affected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, day="day")
    table.replace_periods(make_dated_df(spark, (JULY, "a", 1), (AUGUST, "b", 2)))
    files = table.read_touched(make_dated_df(spark, (AUGUST, "c", 3))).inputFiles()
    assert files and all("2025-08" in path for path in files)


def test_empty_table_preserves_columns(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, day="day")
    with pytest.raises(InputError, match="no table"):
        table.read()
    table.replace_periods(make_dated_df(spark))
    assert table.read().columns == ["day", "key", "value"] and table.read().isEmpty()


def test_unpartitioned_table_can_be_overwritten_with_empty_dataframe(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    for row_count in (3, 0):
        table.replace_periods(spark.range(row_count))
        assert table.read().count() == row_count


def test_sheet_record_serialization(spark):
    schema = (
        "day date, `as.text` string, name string, whole double, part double, none int"
    )
    df = create_local_dataframe(
        spark, [(AUGUST, "2025/8/1", 'ё"', 3.0, 0.25, None)], schema
    )
    record = exports.with_sheet_record(df, text_days=["as.text"]).first()[
        exports.RECORD_COLUMN
    ]
    assert record == (
        '{"fields":{"day":1753977600000,"as.text":1753977600000,'
        '"name":"ё\\"","whole":3,"part":0.25,"none":null}}'
    )


def test_csv_and_json_exports(spark, tmp_path):
    df = make_dated_df(spark, (JULY, ' a,"b" ', None)).coalesce(1)
    assert read_export_lines(exports.export_csv(df, tmp_path)) == [
        "day,key,value",
        '2025-07-01," a,""b"" ",',
    ]
    assert read_export_lines(exports.export_csv(df.limit(0), tmp_path)) == [
        "day,key,value"
    ]
    (line,) = read_export_lines(exports.export_json(df, tmp_path))
    assert json.loads(line) == {"day": "2025-07-01", "key": ' a,"b" ', "value": None}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a cluster SparkSession; the HDFS path is a dummy value.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"

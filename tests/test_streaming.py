"""Check that streaming jobs match batch results across restarts and replayed micro-batches."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from stallwise.plans.ads.product_reports import product_report_table
from stallwise.plans.imports.layouts import ACCRUALS, ORDERS
from stallwise.plans.imports.loading import (
    bootstrap_table,
    export_table,
    read_imported_rows,
)
from stallwise.plans.logistics.accruals import DELIVERY_CHARGE_TYPE
from stallwise.plans.periods import IMPORT_DAYS
from stallwise.plans.sales.daily import count_daily_arrivals
from stallwise.plans.sales.lines import CANCELLED_STATUS
from stallwise.sources.files import REJECTED, REJECTED_SCHEMA
from stallwise.sources.responses import FAILURES, FAILURES_SCHEMA
from stallwise.sources.tables import read_table
from stallwise.streaming import ingest, matching, sales
from stallwise.streaming.runs import StreamRun
from tests.building import make_delimited_file, workbook, write_files
from tests.by_hand import files
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def places(tmp_path):
    """Return the source path, target path and run configuration for a streaming job."""
    return f"{tmp_path}/inbox", f"{tmp_path}/table", StreamRun(f"{tmp_path}/progress")


def simulate_crash_before_commit(tmp_path):
    """Delete the latest checkpoint commit so Spark replays the already written micro-batch."""
    commits_dir = tmp_path / "progress/stream/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def test_order_lines_are_ingested_exactly_once(spark, small_dir, places, tmp_path):
    lines_df = read_table(spark, small_dir, "order_lines")
    for batch_filter in ("line_id > 900", "line_id < 1200"):
        lines_df.filter(batch_filter).write.parquet(places[0], mode="append")
        ingest.ingest_order_lines(spark, *places).awaitTermination()
        simulate_crash_before_commit(tmp_path)
    stored_df = export_table(spark, places[1], ORDERS).read()
    assert_same_rows(
        stored_df.select("row_md5"),
        collect_rows(lines_df.select(ORDERS.row_hash()).distinct()),
    )


def test_daily_sales_include_late_data_without_double_counting(
    spark, small_dir, places, tmp_path
):
    lines_df = read_table(spark, small_dir, "order_lines")
    for remainder in range(2):
        lines_df.filter(f"line_id % 2 = {remainder}").write.parquet(
            places[0], mode="append"
        )
        sales.track_daily_sales(spark, *places).awaitTermination()
    simulate_crash_before_commit(tmp_path)
    sales.track_daily_sales(spark, *places).awaitTermination()
    assert list(tmp_path.glob("progress/stream/state/**/*.changelog"))
    assert_same_rows(
        sales.get_daily_sales_table(spark, places[1]).read(),
        collect_rows(count_daily_arrivals(lines_df)),
    )


def test_out_of_order_file_stream_matches_batch_import(spark, small_dir, inbox, places):
    exports = read_stored_rows(small_dir, "export_files", kind="accruals")
    table = bootstrap_table(
        read_table(spark, small_dir, "accruals"), places[1], ACCRUALS
    )
    for batch in (exports[len(exports) // 2 :], exports[: len(exports) // 2]):
        write_files(inbox, batch)
        ingest.ingest_export_files(
            spark, *places, ACCRUALS, IMPORT_DAYS
        ).awaitTermination()
    expected, _ = files.import_exports(small_dir, ACCRUALS, "accruals")
    assert_same_rows(
        read_imported_rows(table).select("row_md5"), [row[:1] for row in expected]
    )


def test_file_stream_stays_active_after_rejecting_files(spark, places, tmp_path):
    header = [ACCRUALS.aliases[name][0] for name in ACCRUALS.hash_columns]
    first_row, second_row = (
        ["2025-09-02", "type", shipment, "sku", "item", "1"]
        for shipment in ("s1", "s2")
    )
    inbox = tmp_path / "inbox"
    target = places[1]
    run_config = StreamRun(places[2].progress, "0 seconds", 2)
    inbox.mkdir()
    (inbox / "1_a.csv").write_bytes(make_delimited_file([header, first_row]))
    # The corrupt workbook is synthetic.
    (inbox / "2_b.xlsx").write_bytes(b"not a workbook")
    (inbox / "3_it's [c]%.xlsx").write_bytes(
        workbook(Tab=[header, first_row, second_row])
    )
    (inbox / "4_d.csv").touch()
    query = ingest.ingest_export_files(spark, str(inbox), target, run_config, ACCRUALS)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    target_table = export_table(spark, target, ACCRUALS)
    assert_same_rows(
        target_table.read().select("shipment_or_service"), [("s1",), ("s2",)]
    )
    rejected_df = target_table.notes(REJECTED, REJECTED_SCHEMA).drop("problem")
    assert_same_rows(rejected_df, [(2, "b.xlsx"), (4, "d.csv")])


def test_late_arriving_older_report_only_fills_missing_fields(spark, table, places):
    bodies = {
        3: {"rows": [{"SKU": "1", "Views": 3}]},
        1: {"rows": [{"SKU": "1", "Views": 1, "Clicks": 1}]},
    }
    for response_id, body in bodies.items():
        metadata = {"kind": "product_report", "date_from": date(2025, 9, 1)}
        rows = [
            {"response_id": response_id, "body": body},
            {"response_id": response_id + 1},
        ]
        responses_df = table("api_responses", *[row | metadata for row in rows])
        responses_df.write.parquet(places[0], mode="append")
        ingest.upsert_product_reports(spark, *places).awaitTermination()
    target_table = product_report_table(spark, places[1])
    assert collect_rows(target_table.read().select("view_count", "click_count")) == [
        (3.0, 1.0)
    ]
    assert target_table.notes(FAILURES, FAILURES_SCHEMA).count() == 2


def test_stream_join_matches_across_batches_within_inclusive_time_bound(
    spark, table, places, tmp_path
):
    start = datetime(2025, 3, 1, 6)
    join_window = timedelta(hours=336)

    def make_line(line_id, shipment, delay, status=None):
        return {
            "line_id": line_id,
            "shipment_no": shipment,
            "loaded_at": start + delay,
            "status": status,
        }

    def make_fee(accrual_id, shipment, delay):
        accrual_fields = {
            "accrual_type": DELIVERY_CHARGE_TYPE,
            "logistics": "-5,5",
            "shipment_or_service": shipment,
        }
        return {"accrual_id": accrual_id, "loaded_at": start + delay, **accrual_fields}

    no_delay = timedelta()
    past_window = join_window + timedelta(seconds=1)
    hot_key_lines = [make_line(n, "hot", no_delay) for n in range(100, 140)]
    batches = [
        (
            [
                *hot_key_lines,
                make_line(1, "", no_delay),
                make_line(2, "hot", no_delay, CANCELLED_STATUS),
            ],
            [make_fee(1, "", no_delay), make_fee(2, "early", no_delay)],
        ),
        ([make_line(3, "other", join_window)], [make_fee(3, "unknown", join_window)]),
        (
            [make_line(4, "early", join_window), make_line(5, "early", past_window)],
            [make_fee(4, "hot", join_window), make_fee(5, "hot", past_window)],
        ),
    ]
    inbox, target, run_config = places
    for lines, fees in batches:
        table("order_lines", *lines).write.parquet(f"{inbox}/lines", mode="append")
        table("accruals", *fees).write.parquet(f"{inbox}/fees", mode="append")
        sources = f"{inbox}/lines", f"{inbox}/fees"
        query = matching.match_accruals(spark, *sources, target, run_config)
        query.awaitTermination()
        simulate_crash_before_commit(tmp_path)
    expected = [
        (4, 2, "early", 5.5, -14),
        *[(n, 4, "hot", 5.5, 14) for n in range(100, 140)],
    ]
    assert_same_rows(matching.read_matched_pairs(spark, target), expected)


def test_stream_join_keeps_all_matches_with_out_of_order_single_file_batches(
    spark, table, places
):
    inbox, target, run_config = places
    for month in (9, 6, 3):
        metadata = {"loaded_at": datetime(2025, month, 1)}
        line_df = table(
            "order_lines", {"line_id": month, "shipment_no": "s", **metadata}
        )
        line_df.write.parquet(f"{inbox}/lines", mode="append")
        accrual_fields = {
            "accrual_id": 12 - month,
            "accrual_type": DELIVERY_CHARGE_TYPE,
            "shipment_or_service": "s",
        }
        fee_df = table(
            "accruals", {**accrual_fields, "loaded_at": datetime(2025, 12 - month, 2)}
        )
        fee_df.write.parquet(f"{inbox}/fees", mode="append")
    single_file_config = StreamRun(run_config.progress, files_per_batch=1)
    query = matching.match_accruals(
        spark, f"{inbox}/lines", f"{inbox}/fees", target, single_file_config
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_same_rows(
        matching.read_matched_pairs(spark, target),
        [(n, n, "s", 0.0, 1) for n in (3, 6, 9)],
    )

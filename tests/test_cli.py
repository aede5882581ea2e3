"""Tests for the CLI commands."""

from __future__ import annotations

import json

import pytest

from stallwise import cli
from tests.building import write_responses, write_files
from tests.by_hand.cells import read_stored_rows


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    """Return a CLI runner that expands DATA and TMP to paths and returns (exit code, output)."""

    def run_command(line):
        argv = line.replace("DATA", small_dir).replace("TMP", str(tmp_path)).split()
        return cli.main(argv, spark), "".join(capsys.readouterr())

    return run_command


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        ("daily-close --days 2025-09-01..2025-09-02", "operations_report: "),
        ("export-logistics --days 2025-08-30,2025-09-02 --tariff old", "commit="),
        ("export-ads --exclude-field placement --exclude PLACEMENT_TOP", "merged"),
        ("export-pivot --table accruals --spec TMP/spec.json", "commit="),
        ("load-campaign-reports --states", "reason"),
        ("load-product-reports", "reason"),
        ("backfill-product-reports --days 2025-09-08..2025-09-09", "2025-09-09"),
        ("load-stock", "reason"),
        ("load-sizes", "reason"),
        ("load-shared-sheets", "reason"),
        ("plan-purchases-from-sheets --days 2025-09-14", "unit_cost"),
        ("track-statuses --source TMP/inbox", "problem"),
        ("restate-logistics --current-to 2025-09-14T06:00", ""),
    ],
)
@pytest.mark.usefixtures("inbox")
def test_jobs_with_table_input(run, tmp_path, line, printed):
    (tmp_path / "spec.json").write_text(
        json.dumps({"layout": {"rows": ["accrual_type"]}})
    )
    exit_code, output = run(f"{line} --data DATA --target TMP/out")
    assert exit_code == 0 and printed in output
    assert list(tmp_path.glob("out/**/_SUCCESS"))


@pytest.mark.parametrize("kind", ["orders", "accruals", "upload"])
def test_jobs_with_directory_input(run, small_dir, tmp_path, kind):
    write_files(tmp_path / "in", read_stored_rows(small_dir, "export_files", kind=kind))
    exit_code, output = run(
        f"import-{kind.rstrip('s')}s --source TMP/in --target TMP/out"
    )
    assert exit_code == 0 and "problem" in output
    assert list(tmp_path.glob("out/*/stored_period=*/*.parquet"))


def test_jobs_with_saved_response_input(run, small_dir, tmp_path):
    write_responses(
        tmp_path / "in", read_stored_rows(small_dir, "api_responses", kind="stock_page")
    )
    assert "reason" in run("import-answers --source TMP/in --target TMP/flat")[1]
    assert "reason" in run("load-stock --answers --data TMP/in --target TMP/stock")[1]
    assert list(tmp_path.glob("flat/stock_page/*/_SUCCESS")) and list(
        tmp_path.glob("stock/*/_SUCCESS")
    )


def test_upload_jobs_use_trained_encoding_model(spark, run, inbox, tmp_path):
    (inbox / "1_list.csv").write_bytes("Товар;n\nКоврик;1\n".encode("koi8-r"))
    assert run("learn-encodings --data DATA --target TMP/model")[0] == 0
    for job in ("detect-encodings", "import-uploads"):
        assert (
            run(f"{job} --source TMP/inbox --target TMP/{job} --encodings TMP/model")[0]
            == 0
        )
    assert (
        spark.read.parquet(f"{tmp_path}/detect-encodings").first().encoding_name
        == "koi8-r"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/import-uploads").first().cell_text == "Коврик"
    )


@pytest.mark.parametrize("table", ["api_responses", "ad_stats"])
def test_search_reads_filters_from_file(run, tmp_path, table):
    (tmp_path / "filters.json").write_text('{"plain": {"extra.Bid": null}}')
    assert (
        "plain"
        in run(f"search --data DATA --table {table} --filters TMP/filters.json")[1]
    )


def test_load_and_report_rerun_inserts_no_rows(run, small_dir, tmp_path):
    write_files(
        tmp_path / "orders", read_stored_rows(small_dir, "export_files", kind="orders")
    )
    (tmp_path / "no-accruals").mkdir()
    path_args = (
        "--data DATA --source TMP/orders --accruals TMP/no-accruals --target TMP/out"
    )
    first_output, second_output = (
        run(f"load-and-report {path_args} --days 2025-09-14")[1] for _ in range(2)
    )
    assert "existing_in_db=0" in first_output and "inserted=0" not in first_output
    assert "inserted=0" in second_output


def test_watch_without_interval_processes_available_files_once(
    run, small_dir, tmp_path
):
    write_files(
        tmp_path / "in", read_stored_rows(small_dir, "export_files", kind="orders")
    )
    for _ in range(2):
        exit_code, _ = run(
            "watch order-files --source TMP/in --target TMP/out --progress TMP/saved"
        )
        assert exit_code == 0
    assert len(list(tmp_path.glob("out/*/_SUCCESS"))) == 1


def test_query_command_lists_and_runs_queries(spark, run, tmp_path):
    assert "sales_windows" in run("query --data DATA")[1]
    assert run("query top_peak_product --data DATA --output TMP/out")[0] == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
    assert (
        "commit="
        in run("query top_peak_product --data DATA --output TMP/json --json")[1]
    )


def test_invalid_input_prints_error_without_traceback(run):
    exit_code, output = run(
        "export-logistics --data DATA --target TMP/out --days 2020-01-01"
    )
    assert (exit_code, output) == (2, "stallwise: no delivery hours for: 2020-01-01\n")

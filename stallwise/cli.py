"""Command-line interface. Run jobs with ``python -m stallwise <job> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import stallwise
from stallwise.errors import InputError
from stallwise.models.encodings import EncodingModel
from stallwise.operators.days import DaySelection, day_range, parse_days
from stallwise.operators.filters import ExclusionRule
from stallwise.operators.pivot import build_raw_view
from stallwise.operators.pivot_layout import build_wide_pivot
from stallwise.operators.pivot_spec import PivotSpec
from stallwise.plans.ads import campaigns, product_reports, totals
from stallwise.plans.answers.loading import load_responses
from stallwise.plans.finance import close, corrections, feeds
from stallwise.plans.finance.economics import CostRules
from stallwise.plans.imports import loading
from stallwise.plans.imports.layouts import ACCRUALS, ORDERS
from stallwise.plans.imports.status_history import StatusHistory
from stallwise.plans.logistics import costs, restatement
from stallwise.plans.logistics.tariff import MODES, Tariff
from stallwise.plans.pivots.search import search_records, search_rows
from stallwise.plans.sheets.planning import plan_from_sheets
from stallwise.plans.sheets.records import load_sheets
from stallwise.plans.stock.feeds import load_product_sizes, load_stock_pages
from stallwise.plans.stock.purchases import PurchaseRules
from stallwise.plans.uploads import recovery
from stallwise.plans.uploads.cells import ingest_uploads, union_uploads
from stallwise.session import build_session
from stallwise.sinks.exports import export_csv, export_json, export_lines
from stallwise.sinks.tables import PeriodTable, open_table
from stallwise.sources.files import REJECTED, REJECTED_SCHEMA, Inbox
from stallwise.sources.responses import FAILURES, FAILURES_SCHEMA, read_saved_responses
from stallwise.sources.tables import SellerData
from stallwise.sources.views import run_sql
from stallwise.streaming import ingest
from stallwise.streaming.ledger import book_accruals
from stallwise.streaming.matching import match_accruals
from stallwise.streaming.runs import StreamRun
from stallwise.streaming.sales import track_daily_sales

Job = Callable[[SellerData, argparse.Namespace], None]

STREAMS = {
    "order-files": partial(ingest.ingest_export_files, layout=ORDERS),
    "accrual-files": partial(ingest.ingest_export_files, layout=ACCRUALS),
    "order-lines": ingest.ingest_order_lines,
    "product-reports": ingest.upsert_product_reports,
    "daily-sales": track_daily_sales,
    "accrual-ledger": book_accruals,
}

OPTIONS = {
    "--data": {"required": True, "help": "folder with the seller's tables"},
    "--source": {"required": True, "help": "folder with the received files"},
    "--target": {
        "required": True,
        "help": "folder to write to; nothing in it is overwritten",
    },
    "--days": {"help": "days separated by commas, or a range FIRST..LAST"},
    "--days-back": {"type": int, "help": "so many days, ending yesterday"},
    "--sheet": {"help": "workbook tab: a name, or an index from 0"},
    "--date-cells": {
        "action": "store_true",
        "help": "read date-typed workbook cells as days",
    },
    "--current-to": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the load time up to which the stored costs are complete",
    },
    "--json": {"action": "store_true", "help": "write --output as JSON lines"},
    "--start-row": {"type": int, "default": 1, "help": "the header's row, from 1"},
    "--retry-separators": {
        "action": "store_true",
        "help": "try others if a file splits badly",
    },
    "--campaigns": {"nargs": "*", "default": (), "help": "campaign ids (default: all)"},
    "--states": {"nargs": "*", "default": campaigns.ACTIVE_STATES},
    "--stop-on-failure": {"action": "store_true"},
    "--exclude-field": {"default": totals.SHOP_WIDE.field},
    "--exclude": {
        "nargs": "*",
        "default": totals.SHOP_WIDE.values,
        "help": "values to leave out",
    },
    "--tariff": {"choices": MODES, "default": Tariff.mode},
    "--new-tariff-from": {"default": Tariff.new_from},
    "--hours": {
        "choices": (costs.HAND_KEPT, costs.FROM_ACCRUALS),
        "default": costs.HAND_KEPT,
    },
    "--refuse-missing-hours": {"action": "store_true"},
    "--safety-days": {"type": int, "default": PurchaseRules.safety_days},
    "--roubles-per-yuan": {"type": float, "default": PurchaseRules.roubles_per_yuan},
    "--stop-after": {"choices": tuple(close.CONTROLS), "default": close.REPORT},
    "--table": {"required": True, "help": "name of the table to read"},
    "--spec": {
        "required": True,
        "type": Path,
        "help": "JSON file with a saved pivot layout",
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: show the first rows)"
    },
    "--accruals": {"required": True, "help": "folder in which accruals arrive"},
    "--progress": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "--every": {"help": "keep running and look so often, such as '5 minutes'"},
    "--answers": {
        "action": "store_true",
        "help": "--data is a folder of saved JSON answers",
    },
    "--encodings": {
        "help": "a model from learn-encodings (default: go by word shapes alone)"
    },
    "--report": {"required": True, "help": "folder of the published report table"},
    "--filters": {
        "required": True,
        "type": Path,
        "help": "JSON file with filters by name",
    },
    "--uploads": {"help": "folder of the table that import-uploads has written"},
    "--label": {
        "nargs": "*",
        "default": (),
        "help": "uploads as a source: LABEL=ID[,ID...]",
    },
    "--set": {
        "nargs": "*",
        "default": (),
        "help": "parameters: NAME=VALUE, as JSON or text",
    },
    "statement": {"help": "one SQL query, with :NAME for each parameter"},
    "stream": {"choices": tuple(STREAMS)},
    "name": {"nargs": "?", "help": "the query (default: list them)"},
}

JOBS: dict[Job, Sequence[str]] = {}


def job(*options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name, with the given OPTIONS."""

    def register(function: Job) -> Job:
        JOBS[function] = options
        return function

    return register


@job("--source", "--target", "--days", "--days-back")
def import_orders(data: SellerData, args: argparse.Namespace) -> None:
    """Append new order lines from export files to the order table."""
    _report_import(
        loading.import_orders(
            data.spark, args.source, args.target, _build_day_selection(args)
        )
    )


@job("--source", "--target", "--days", "--days-back", "--sheet", "--date-cells")
def import_accruals(data: SellerData, args: argparse.Namespace) -> None:
    """Append new rows from accrual reports and workbooks to the accrual table."""
    settings = (_build_day_selection(args), args.sheet, args.date_cells)
    _report_import(
        loading.import_accruals(data.spark, args.source, args.target, *settings)
    )


@job(
    "--source",
    "--target",
    "--sheet",
    "--start-row",
    "--retry-separators",
    "--encodings",
)
def import_uploads(data: SellerData, args: argparse.Namespace) -> None:
    """Ingest user-uploaded files into a table of cells."""
    settings = (
        args.sheet,
        args.start_row,
        args.retry_separators,
        _load_encoding_model(data, args),
    )
    table = ingest_uploads(data.spark, args.source, args.target, *settings)
    table.notes(REJECTED, REJECTED_SCHEMA).show(truncate=False)


@job("--data", "--target")
def learn_encodings(data: SellerData, args: argparse.Namespace) -> None:
    """Train an encoding detection model on the stored names and titles."""
    EncodingModel.learn_from(data).save(data.spark, args.target)


@job("--source", "--target", "--encodings")
def detect_encodings(data: SellerData, args: argparse.Namespace) -> None:
    """Write each text file's detected encoding and confidence, and show low-confidence results."""
    inbox = Inbox(data.spark, args.source)
    encodings_df = recovery.write_detected_encodings(
        inbox, _load_encoding_model(data, args), args.target
    )
    recovery.filter_uncertain_encodings(encodings_df).show(truncate=False)


@job("--data", "--source", "--target")
def track_statuses(data: SellerData, args: argparse.Namespace) -> None:
    """Track order line status history from the stored lines and successive exports."""
    history = StatusHistory(data.spark, args.target)
    history.start(data["order_lines"])
    history.update(Inbox(data.spark, args.source))
    history.rejected().show(truncate=False)


@job("--source", "--target")
def import_answers(data: SellerData, args: argparse.Namespace) -> None:
    """Load a folder of saved JSON API responses into one flat table per response type."""
    load_responses(data.spark, args.source, args.target).unreadable_files().show(
        truncate=False
    )


@job(
    "--data",
    "--answers",
    "--target",
    "--days",
    "--days-back",
    "--campaigns",
    "--states",
)
def load_campaign_reports(data: SellerData, args: argparse.Namespace) -> None:
    """Upsert fetched campaign reports."""
    filters = (_build_day_selection(args), args.campaigns, args.states)
    _report_failures(
        campaigns.load_campaign_reports(
            _load_responses(data, args), args.target, *filters
        ).table
    )


@job("--data", "--answers", "--target", "--days")
def load_product_reports(data: SellerData, args: argparse.Namespace) -> None:
    """Upsert fetched pay-per-order reports."""
    responses = _load_responses(data, args)
    _report_failures(
        product_reports.load_product_reports(responses, args.target, _days(args))
    )


@job("--data", "--answers", "--target", "--days", "--stop-on-failure")
def backfill_product_reports(data: SellerData, args: argparse.Namespace) -> None:
    """Backfill pay-per-order reports for pending days and show daily totals."""
    backfill = product_reports.backfill_product_reports(
        _load_responses(data, args),
        args.target,
        _days(args) or (),
        args.stop_on_failure,
    )
    backfill.day_totals.orderBy("stat_day").show(len(_days(args)))
    _report_failures(backfill.table)


@job("--data", "--answers", "--target")
def load_stock(data: SellerData, args: argparse.Namespace) -> None:
    """Load fetched warehouse stock pages as the current inventory snapshot."""
    _report_failures(load_stock_pages(_load_responses(data, args), args.target))


@job("--data", "--answers", "--target")
def load_sizes(data: SellerData, args: argparse.Namespace) -> None:
    """Load fetched product dimensions and volumes."""
    _report_failures(load_product_sizes(_load_responses(data, args), args.target))


@job("--data", "--source", "--accruals", "--target", "--days")
def load_and_report(data: SellerData, args: argparse.Namespace) -> None:
    """Run all loads, then publish the operations report from the loaded tables."""
    run = feeds.load_and_report(
        data, args.source, args.accruals, _days(args) or (), args.target
    )
    print(run.report.counts)
    run.rejected_files.show(truncate=False)
    run.unreadable_responses.show(truncate=False)


@job("--data", "--target", "--days")
def plan_purchases_from_sheets(data: SellerData, args: argparse.Namespace) -> None:
    """Publish the purchase plan using in-transit stock and costs from the shared sheets."""
    run = plan_from_sheets(data, _days(args) or (), args.target)
    print(run.plan.counts)
    run.failures.show(truncate=False)
    run.unmatched_records.show(truncate=False)


@job("--data", "--target", "--current-to", "--tariff", "--new-tariff-from")
def restate_logistics(data: SellerData, args: argparse.Namespace) -> None:
    """Restate the stored logistics costs, creating the table if it does not exist."""
    settings = (data, args.target, args.current_to, _load_tariff(data, args))
    if not restatement.get_cost_table(data.spark, args.target).exists():
        restatement.publish_costs(*settings)
    restatement.restate_costs(*settings)


@job(
    "--data",
    "--report",
    "--target",
    "--days",
    "--tariff",
    "--new-tariff-from",
    "--hours",
)
def correct_profit(data: SellerData, args: argparse.Namespace) -> None:
    """Restate the published profit without double-counting booked delivery fees."""
    rules = CostRules(_load_tariff(data, args), args.hours)
    settings = (args.report, _days(args) or (), args.target, rules)
    corrections.publish_corrections(data, *settings).rows.filter("false_loss").show()


@job("--data", "--answers", "--target")
def load_shared_sheets(data: SellerData, args: argparse.Namespace) -> None:
    """Load exported shared-sheet pages as typed values."""
    _report_failures(load_sheets(_load_responses(data, args), args.target))


@job("--data", "--target", "--days", "--exclude-field", "--exclude")
def export_ads(data: SellerData, args: argparse.Namespace) -> None:
    """Export advertising totals per day and product as CSV."""
    exclusion = ExclusionRule(args.exclude_field, args.exclude)
    export = totals.export_daily_totals(
        data["ad_stats"], args.target, _days(args), exclusion
    )
    print(*export.folders.values(), sep="\n")


@job("--data", "--target", "--days", "--tariff", "--new-tariff-from", "--hours")
def export_logistics(data: SellerData, args: argparse.Namespace) -> None:
    """Export logistics costs per day and product as CSV."""
    daily_costs_df = costs.daily_costs(
        data, _days(args), _load_tariff(data, args), args.hours
    )
    print(export_csv(daily_costs_df.orderBy("order_day", "product_id"), args.target))


@job("--data", "--target", "--table", "--spec")
def export_pivot(data: SellerData, args: argparse.Namespace) -> None:
    """Export a pivot of any table as formatted CSV."""
    spec = PivotSpec.from_json(args.spec.read_text(encoding="utf-8"))
    source_df = data[args.table]
    if spec.raw:
        print(export_csv(build_raw_view(source_df, spec), args.target))
    else:
        print(
            export_lines(
                build_wide_pivot(source_df, spec).csv_lines(), "csv_line", args.target
            )
        )


@job(
    *("--data", "--target", "--days", "--safety-days", "--roubles-per-yuan"),
    *(
        "--tariff",
        "--new-tariff-from",
        "--hours",
        "--refuse-missing-hours",
        "--stop-after",
    ),
)
def daily_close(data: SellerData, args: argparse.Namespace) -> None:
    """Publish both stock plans and the operations report."""
    purchase_rules = PurchaseRules(
        args.safety_days, roubles_per_yuan=args.roubles_per_yuan
    )
    cost_rules = CostRules(
        _load_tariff(data, args), args.hours, args.refuse_missing_hours
    )
    days = _days(args) or ()
    loaded_data = feeds.with_loaded_tables(data, args.data)
    tables = close.run_daily_close(
        loaded_data, days, args.target, purchase_rules, cost_rules, args.stop_after
    )
    for name, published in tables.items():
        print(
            f"{name}: {published.counts.inserted} inserted, {published.counts.duplicates} skipped"
        )


@job("stream", "--source", "--target", "--progress", "--every")
def watch(data: SellerData, args: argparse.Namespace) -> None:
    """Stream new files from a folder, resuming from the checkpoint."""
    run = StreamRun(args.progress, args.every)
    STREAMS[args.stream](data.spark, args.source, args.target, run).awaitTermination()


@job("--source", "--accruals", "--target", "--progress", "--every")
def watch_deliveries(data: SellerData, args: argparse.Namespace) -> None:
    """Join the order line stream with the delivery accrual stream."""
    run = StreamRun(args.progress, args.every)
    match_accruals(
        data.spark, args.source, args.accruals, args.target, run
    ).awaitTermination()


@job("--data", "--table", "--filters", "--output", "--json")
def search(data: SellerData, args: argparse.Namespace) -> None:
    """Search a table, or the shared-sheet records in api_responses, with nested filters."""
    df = data[args.table]
    filters = args.filters.read_text(encoding="utf-8")
    if args.table == "api_responses":
        result = search_records(df, filters)
        _output_result(result.matches, args)
        result.unreadable_pages.show(truncate=False)
    else:
        _output_result(search_rows(df, filters), args)


@job("statement", "--data", "--uploads", "--label", "--set", "--output", "--json")
def sql(data: SellerData, args: argparse.Namespace) -> None:
    """Run a SQL query against the stored tables and labelled uploads."""
    for label, file_ids in _parse_key_value_args(args.label).items():
        if not all(map(str.isdecimal, file_ids.split(","))):
            raise InputError(f"the label {label!r} needs file ids, not {file_ids!r}")
        cells_df = open_table(data.spark, args.uploads).read()
        data.register(
            label, union_uploads(cells_df, list(map(int, file_ids.split(","))))
        )
    params = {
        name: _parse_json_or_text(value)
        for name, value in _parse_key_value_args(args.set).items()
    }
    _output_result(run_sql(data, args.statement, params), args)


@job("name", "--data", "--output", "--json")
def query(data: SellerData, args: argparse.Namespace) -> None:
    """Run a predefined query with its default settings."""
    queries = discover_queries()
    if args.name is None:
        for name, function in queries.items():
            print(f"{name:30}{_docstring_summary(function)}")
    elif args.name not in queries:
        raise InputError(f"there is no query {args.name!r}")
    else:
        _output_result(queries[args.name](data.spark, args.data), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the plan and model ``queries`` modules, keyed by name."""
    module_names = [
        module.name
        for package in map(import_module, ("stallwise.plans", "stallwise.models"))
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in module_names
        if module.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code: 0 on success, 2 on invalid input."""
    parser = argparse.ArgumentParser(prog="stallwise", description=stallwise.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for function, options in JOBS.items():
        name = function.__name__.replace("_", "-")
        summary = _docstring_summary(function)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=function, data=None)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stallwise").setLevel(logging.INFO)
    try:
        args.job(SellerData(spark or build_session(args.job.__name__), args.data), args)
    except InputError as error:
        print(f"stallwise: {error}", file=sys.stderr)
        return 2
    return 0


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output and args.json:
        print(export_json(result, args.output))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _load_responses(data: SellerData, args: argparse.Namespace) -> DataFrame:
    return (
        read_saved_responses(data.spark, args.data)
        if args.answers
        else data["api_responses"]
    )


def _load_encoding_model(data: SellerData, args: argparse.Namespace) -> EncodingModel:
    return (
        EncodingModel.load(data.spark, args.encodings)
        if args.encodings
        else EncodingModel()
    )


def _parse_key_value_args(arguments: Sequence[str]) -> dict[str, str]:
    return {name: value for name, _, value in (arg.partition("=") for arg in arguments)}


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value


def _days(args: argparse.Namespace) -> list | None:
    if args.days is None:
        return None
    start, is_range, end = args.days.partition("..")
    return parse_days(day_range(start, end) if is_range else args.days)


def _build_day_selection(args: argparse.Namespace) -> DaySelection:
    return DaySelection(_days(args) or (), days_back=args.days_back)


def _load_tariff(data: SellerData, args: argparse.Namespace) -> Tariff:
    return Tariff.from_table(
        data["fee_rules"], mode=args.tariff, new_from=args.new_tariff_from
    )


def _report_import(result: loading.Imported) -> None:
    print(result.counts)
    result.rejected.show(truncate=False)


def _report_failures(table: PeriodTable) -> None:
    table.notes(FAILURES, FAILURES_SCHEMA).show(truncate=False)

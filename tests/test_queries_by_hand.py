"""Check built-in queries with no SQL equivalent against pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

from stallwise.plain_sql import expand_macros
from stallwise.plans.ads import queries as ads
from stallwise.plans.imports import queries as imports
from stallwise.plans.imports.layouts import ACCRUALS, ORDERS
from stallwise.plans.logistics.queries import approx_delivery_quantiles
from stallwise.plans.periods import BACKFILL_DAYS
from stallwise.plans.pivots.queries import pivot_wide_layout, saved_pivots_run
from stallwise.plans.quality.queries import report_field_discovery
from stallwise.plans.stock.queries import product_volumes_load, stock_pages_load
from stallwise.plans.uploads import queries as uploads
from tests.by_hand import answers, cells, files, pivots
from tests.by_hand.answers import at, text
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows, run_sql


def test_export_header_check(spark, rough_dir):
    expected = []
    for layout in (ORDERS, ACCRUALS):
        for file in read_stored_rows(rough_dir, "export_files", kind=layout.kind):
            header = (files.parse_export(file) or [[]])[0]
            for column in layout.hash_columns:
                match_type, index = files.find_header(header, layout, column)
                header_match = (
                    (None, None) if index is None else (index + 1, header[index])
                )
                expected.append((file["file_id"], column, match_type, *header_match))
    assert {row[2] for row in expected} == {"exact", "contains", "missing"}
    assert_same_rows(imports.export_header_check(spark, rough_dir), expected)


def test_orders_import_stats(spark, rough_dir):
    _, expected_stats = files.import_exports(rough_dir, ORDERS, "order_lines")
    assert_same_rows(imports.orders_import_stats(spark, rough_dir), expected_stats)


def test_upload_format_detect(spark, rough_dir):
    expected = [
        (file["file_id"], *files.detect_format(file)[:3])
        for file in files.list_text_files(rough_dir)
    ]
    assert_same_rows(uploads.upload_format_detect(spark, rough_dir), expected)


def test_upload_separator_fallback(spark, rough_dir):
    expected = [
        (f["file_id"], *files.find_valid_separator(f))
        for f in files.list_text_files(rough_dir)
    ]
    assert_same_rows(uploads.upload_separator_fallback(spark, rough_dir), expected)


def test_upload_column_types(spark, rough_dir):
    expected = []
    for file_id, column_names, rows in files.uploads(rough_dir):
        for col_no, column in enumerate(zip(*rows, strict=True), 1):
            parsed_values = [cells.plain(cell) for cell in column if cell is not None]
            numbers = [number for number in parsed_values if number is not None]
            cast_stats = (
                (len(parsed_values) - len(numbers), sum(numbers))
                if numbers
                else (0, None)
            )
            column_type = "number" if numbers else "string"
            expected.append(
                (
                    file_id,
                    col_no,
                    column_names[col_no - 1],
                    column_type,
                    len(parsed_values),
                    *cast_stats,
                )
            )
    assert_same_rows(uploads.upload_column_types(spark, rough_dir), expected)


def test_upload_pivot(spark, rough_dir):
    groups = defaultdict(list)
    required_columns = ("category", "units", "amount")
    for file_id, column_names, rows in files.uploads(rough_dir):
        for row in rows if set(required_columns) <= set(column_names) else []:
            category, units, amount = (
                row[column_names.index(name)] for name in required_columns
            )
            if cells.leading(units) >= 2:
                for key in ((file_id, False, category or ""), (file_id, True, "")):
                    groups[key].append((cells.leading(units), cells.leading(amount)))
    expected = []
    for key, pairs in groups.items():
        units, amounts = zip(*pairs, strict=True)
        expected.append(
            (*key, len(pairs), sum(units), sum(amounts), fmean(amounts), max(amounts))
        )
    assert_same_rows(uploads.upload_pivot(spark, rough_dir), expected)


def test_campaign_catalog(spark, rough_dir):
    expected = []
    for campaign_id, entry in answers.campaigns(rough_dir).items():
        placement = entry.get("placement")
        keys = ("title", "state", "budget", "budgetType", "weeklyBudget", "updatedAt")
        title, state, *rest = (text(entry, key) for key in keys)
        placements = [placement] if isinstance(placement, str) else placement
        expected.append((campaign_id, title, state, placements, *rest))
    assert_same_rows(ads.campaign_catalog(spark, rough_dir), expected)


def test_report_date_fill(spark, rough_dir):
    rows = answers.iter_campaign_rows(rough_dir)
    expected = [
        (response["response_id"], row_no, day, filled)
        for response, row_no, _, day, filled in rows
    ]
    assert_same_rows(ads.report_date_fill(spark, rough_dir), expected)


def test_campaign_report_load(spark, rough_dir):
    expected = answers.build_campaign_report_table(rough_dir)
    assert_same_rows(ads.campaign_report_load(spark, rough_dir), expected)


def test_product_report_load(spark, rough_dir):
    expected, _ = answers.build_product_report_table(rough_dir)
    assert_same_rows(ads.product_report_load(spark, rough_dir), expected)


def test_product_report_backfill(spark, rough_dir):
    _, counts = answers.build_product_report_table(rough_dir)
    for response, body in answers.answers(rough_dir, "product_report"):
        counts[response["date_from"]].update(responses=1, failed=int(body is None))
    for daily_counts in counts.values():
        daily_counts["rows"] = daily_counts["upserted"] + daily_counts["matched"]
    metric_names = ("responses", "failed", "rows", "upserted", "matched", "modified")
    expected = [
        (day, *(counts[day][name] for name in metric_names)) for day in BACKFILL_DAYS
    ]
    assert_same_rows(ads.product_report_backfill(spark, rough_dir), expected)


def test_ad_stats_merge(spark, rough_dir):
    field_map = {
        "Orders": "order_count",
        "OrdersMoney": "orders_money",
        "MoneySpent": "money_spent",
    }
    stored = {
        (cells.day(doc["stat_date"]), doc["sku"]): {
            field: cells.strict(doc[column]) for field, column in field_map.items()
        }
        for doc in read_stored_rows(rough_dir, "ad_stats", ad_kind="order")
    }
    merged = {}
    for response, row in answers.iter_product_rows(rough_dir):
        key = (response["date_from"], text(row, "SKU", "sku"))
        previous = merged.get(key) or stored.get(key) or dict.fromkeys(field_map)
        merged[key] = previous | {
            name: answers.number(row[name]) for name in field_map if name in row
        }

    def get_merge_outcome(key):
        if key not in stored or key not in merged:
            return "untouched" if key in stored else "inserted"
        return "unchanged" if merged[key] == stored[key] else "updated"

    final_records = (stored | merged).items()
    expected = [
        (*key, *values.values(), get_merge_outcome(key))
        for key, values in final_records
        if None not in key
    ]
    assert len({row[-1] for row in expected}) == 4
    assert_same_rows(ads.ad_stats_merge(spark, rough_dir), expected)


def test_report_field_discovery(spark, rough_dir):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    rows = [
        ("campaign_report", row)
        for _, _, row, _, _ in answers.iter_campaign_rows(rough_dir)
    ]
    rows += [("product_report", row) for _, row in answers.iter_product_rows(rough_dir)]
    types_by_field = defaultdict(list)
    for kind, row in rows:
        for name, value in row.items():
            types_by_field[kind, name].append(json_types.get(type(value), "number"))
    expected = [
        (*key, t[0], len(t), t.count("null"), len(set(t)))
        for key, t in types_by_field.items()
    ]
    assert_same_rows(report_field_discovery(spark, rough_dir), expected)


def test_stock_pages_load(spark, rough_dir):
    rows_by_sku = defaultdict(list)
    for _, body in answers.answers(rough_dir, "stock_page"):
        for row in at(body, "result", "rows") or []:
            rows_by_sku[row.get("sku")].append(row)
    rows_by_sku.pop(None, None)
    expected = []
    for sku, rows in rows_by_sku.items():
        warehouses = {row.get("warehouse_name") for row in rows} - {None}
        amount_fields = ("free_to_sell_amount", "promised_amount", "reserved_amount")
        sums = [sum(row.get(name) or 0 for row in rows) for name in amount_fields]
        expected.append((sku, len(rows), len(warehouses), *sums))
    assert_same_rows(stock_pages_load(spark, rough_dir), expected)


def test_product_volumes_load(spark, rough_dir):
    latest_by_sku = {}
    for _, body in answers.answers(rough_dir, "attribute_page"):
        for entry in at(body, "result") or []:
            depth, width, height = (
                entry.get(name) or 0 for name in ("depth", "width", "height")
            )
            litres = (
                Decimal(depth * width * height)
                .scaleb(-6)
                .quantize(Decimal(".01"), ROUND_HALF_UP)
            )
            latest_by_sku[entry.get("sku")] = (
                entry.get("offer_id"),
                depth,
                width,
                height,
                float(litres),
            )
    expected = [
        (sku, *values) for sku, values in latest_by_sku.items() if sku is not None
    ]
    assert_same_rows(product_volumes_load(spark, rough_dir), expected)


def test_saved_pivots_run(spark, rough_dir):
    expected = list(
        pivots.expected_profile_cells(rough_dir, unusable={"not json", "unknown field"})
    )
    assert any(row[-1] == -7 for row in expected)
    assert_same_rows(saved_pivots_run(spark, rough_dir), expected)


def test_pivot_wide_layout(spark, rough_dir):
    sums, headers = defaultdict(Counter), {}
    for doc in read_stored_rows(rough_dir, "ad_stats"):
        title = doc["campaign_title"] or ""
        sku = doc["sku"] or ""
        for field in ("money_spent", "order_count"):
            header = f"{doc['ad_kind']} / {doc['campaign_state'] or ''} / {field} sum"
            headers[header] = None
            for group_key in ((2, title, sku), (1, title, ""), (0, "", "")):
                sums[group_key][header] += cells.leading(doc[field])
    wide_df = pivot_wide_layout(spark, rough_dir)
    assert wide_df.columns == [
        "row_position",
        "depth",
        "campaign_title",
        "sku",
        *headers,
    ]
    expected = [
        (*group_key, *(float(row[h]) for h in headers))
        for group_key, row in sums.items()
    ]
    assert_same_rows(wide_df.drop("row_position"), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, rough_dir):
    exact_sql = """
        SELECT loaded_at::DATE AS load_day, count(*), count(DISTINCT <<line_hash>>),
               count(DISTINCT shipment_no) FILTER (<<filled: shipment_no>>)
        FROM order_lines GROUP BY ROLLUP (load_day)"""
    expected = {
        day: counts for day, *counts in run_sql(expand_macros(exact_sql), rough_dir)[1]
    }
    actual = imports.approx_import_cardinality(spark, rough_dir).collect()
    assert len(actual) == len(expected)
    for day, row_count, *estimates in actual:
        assert row_count == expected[day][0]
        for estimate, exact_count in zip(estimates, expected[day][1:], strict=True):
            assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_approx_delivery_quantiles_are_within_rank_tolerance(spark, rough_dir):
    exact_sql = """
        SELECT accepted_day, list(hours ORDER BY hours) FROM <<deliveries>>
        WHERE accepted_day IS NOT NULL AND hours > 0 GROUP BY ALL"""
    hours_by_day = dict(run_sql(expand_macros(exact_sql), rough_dir)[1])
    actual = approx_delivery_quantiles(spark, rough_dir).collect()
    assert len(actual) == len(hours_by_day)
    for day, count, *quantiles in actual:
        assert count == len(hours_by_day[day]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, hours in enumerate(hours_by_day[day], 1)
                if hours == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )

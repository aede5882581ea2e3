"""Tests for filters, formulas, pivot tables, pivot layouts and saved profiles."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

import pytest

from stallwise.errors import InputError, MissingColumnsError
from stallwise.operators.filters import ExclusionRule, build_document_filter
from stallwise.operators.formulas import Formula, with_formulas
from stallwise.operators.pivot import PivotBatch, pivot, compute_pivot_cells
from stallwise.operators.pivot_layout import BINARY_COLLATION, build_wide_pivot
from stallwise.operators.pivot_spec import Metric, PivotSpec
from stallwise.operators.small import create_local_dataframe
from stallwise.plans.pivots import browse, profiles
from stallwise.sinks.exports import export_lines
from stallwise.sources.tables import SellerData
from tests.comparing import assert_same_rows, read_export_lines, collect_rows

PIVOT_SPEC = PivotSpec(
    rows=["shop", "item"], cols=["way"], metrics=[Metric("sum.paid")], subtotals=True
)


@pytest.fixture
def sales(spark):
    rows = [
        (1, "a", "x", "q", "1", ["Red", None]),
        (2, "a", "y", "p", "2,5 руб", []),
        (3, "Б", None, "q", "30", None),
        (4, "B", "x", "q", None, ["blue"]),
    ]
    schema = "id int, shop string, item string, way string, `sum.paid` string, tags array<string>"
    return create_local_dataframe(spark, rows, schema)


@pytest.mark.parametrize(
    ("spec", "ids"),
    [
        ({}, [1, 2, 3, 4]),
        ('{"shop": "a", "sum.paid": {"$gt": 1, "$lte": 2.5}}', [2]),
        ({"sum.paid": {"$lt": 1}}, [4]),
        ({"sum.paid": 30}, [3]),
        ({"item": None}, [3]),
        ({"item": {"$ne": "x"}}, [2, 3]),
        ({"item": {"$nin": ["x", None]}, "id": {"$in": [1, 2]}}, [2]),
        ({"sum.paid": {"$gte": "4"}}, [3]),
        ({"tags": "blue"}, [4]),
        ({"tags": {"$exists": False}}, [3]),
        ({"shop": {"$regex": "^б", "$options": "i"}}, [3]),
        (
            {
                "way": "q",
                "$or": [{"id": 1}, {"$and": [{"id": {"$gt": 1}}, {"item": "x"}]}],
            },
            [1, 4],
        ),
        ({"$or": [{"id": {"$near": 1}}, {"$where": "true"}, {"id": {"$in": 1}}]}, []),
    ],
)
def test_document_filters(sales, spec, ids):
    matched_df = sales.filter(build_document_filter(spec, sales.schema))
    assert sorted(row.id for row in matched_df.collect()) == ids


def test_exclusions(sales):
    def get_excluded_ids(rule):
        return sorted(
            row.id for row in sales.filter(rule.applies(sales.schema)).collect()
        )

    assert get_excluded_ids(ExclusionRule("tags", ["red"])) == []
    assert get_excluded_ids(ExclusionRule("tags", ["red"], ignore_case=True)) == [1]
    assert get_excluded_ids(
        ExclusionRule("Item", ["y", 4], aliases=["item", "id"])
    ) == [2, 4]
    assert get_excluded_ids(ExclusionRule("item", [])) == []


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("-id + 2 * (`sum.paid` - 0.5) ** 2 % 5", 1.0),
        ('NUM("sum.paid") / 2', 1.25),
        ("DIV(id, 0) + div(id, 0, 7)", 7.0),
        ("IFERROR(0 / 0, id)", 2.0),
        ("1 / (1 / 0)", 0.0),
        ("id / item", -9.0),
        ("(id < 2) + 2 * (id <= 2) + 4 * (id > 2) + 8 * (id >= 2)", 10.0),
        ("2 * (id == 2) + (id <> 2)", 2.0),
        ("(id > 1 AND item) + 2 * (item || id != 3) + 4 * (not item)", 6.0),
        ("if(item > 0, id / item, 5) + (0 / 0 > 1) + IF(0 / 0, 1, 0)", 5.0),
        ("MIN(id, 1, 3) + MAX(id, -1) + ABS(-id)", 5.0),
        ("ROUND(`sum.paid`) + 10 * ROUND(-2.5) + ROUND(0.49999999999999994)", -17.0),
    ],
)
def test_formulas(sales, text, value):
    formulas = [Formula("first", text), Formula("second", "first + 1")]
    row = with_formulas(sales.filter("id = 2"), formulas, fallback=-9).first()
    assert (row["first"], row["second"]) == (value, value + 1)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "id +",
        "1 < id < 3",
        "id in id",
        "reflect('a', 'b')",
        "DIV(id)",
        "id.real",
        "[id]",
        "None",
        "DIV(a=1, b=2)",
    ],
)
def test_invalid_formulas_are_rejected(text):
    with pytest.raises(InputError, match="invalid formula"):
        Formula("wrong", text)


@pytest.mark.parametrize(
    ("nest", "value"),
    [("{} / id", 2.0**-39), ("ROUND({} * 1.2)", 2.0), ("IFERROR(1 + {})", 42.0)],
)
def test_plan_size_grows_linearly_with_formula_depth(sales, plan_of, nest, value):
    plan_sizes, text = [], "id"
    for _ in range(2):
        for _ in range(20):
            text = nest.format(text)
        spec = PivotSpec(metrics=[Metric("deep")], formulas=[Formula("deep", text)])
        plan_sizes.append(len(plan_of(total_df := pivot(sales.filter("id = 2"), spec))))
    assert plan_sizes[1] < 2.5 * plan_sizes[0]
    assert collect_rows(total_df) == [(0, value)]
    assert with_formulas(sales.filter("id = 2"), spec.formulas).first().deep == value


def test_subtotals_and_empty_cells(sales):
    cells = pivot(sales.filter("shop = 'a' OR item IS NULL"), PIVOT_SPEC)
    assert cells.columns == ["depth", "shop", "item", "way", "sum.paid sum"]
    pivot_rows = {(2, "a", "x"): (0, 1), (2, "a", "y"): (2.5, 0), (2, "Б", ""): (0, 30)}
    pivot_rows |= {
        (1, "a", ""): (2.5, 1),
        (1, "Б", ""): (0, 30),
        (0, "", ""): (2.5, 31),
    }
    expected = [
        (*key, way, float(values[way == "q"]))
        for key, values in pivot_rows.items()
        for way in "pq"
    ]
    assert_same_rows(cells, expected)


def test_formula_metric_computes_ratio_of_sums(sales):
    spec = PivotSpec(
        metrics=[Metric("rate", "max")], formulas=[Formula("rate", "`sum.paid` / id")]
    )
    assert collect_rows(pivot(sales, spec)) == [(0, 3.35)]
    assert collect_rows(pivot(sales, replace(spec, ranges={"rate": (1.25, None)}))) == [
        (0, 6.5)
    ]


@pytest.mark.parametrize(("enabled", "value"), [(True, 5.0), (False, None)])
def test_saved_layout_can_disable_iferror_fallback(sales, enabled, value):
    saved_spec = {
        "layout": {"vals": [{"field": "rate"}]},
        "formulas": [{"name": "rate", "expr": "id / item"}],
        "iferrorAllEnabled": enabled,
        "iferrorFallback": 5,
    }
    assert collect_rows(pivot(sales, PivotSpec.from_json(saved_spec))) == [(0, value)]


def test_default_metric_raw_view_and_empty_result(sales):
    spec = PivotSpec(contains={"shop": "A"}, hidden=["shop", "item", "way", "sum.paid"])
    assert pivot(sales, spec).first().asDict() == {"depth": 0, "id count": 2}
    assert_same_rows(pivot(sales, replace(spec, raw=True)), [(1, "Red"), (2, "")])
    for layout in (spec, PIVOT_SPEC):
        assert pivot(sales, replace(layout, contains={"shop": "none"})).isEmpty()


def test_request_validation(spark, sales):
    data = SellerData(spark, sales=sales)
    with pytest.raises(InputError, match="not an allowed source"):
        browse.run_pivot(data, "salaries", PIVOT_SPEC)
    with pytest.raises(MissingColumnsError, match="typo, region"):
        browse.run_pivot(
            data, "sales", PivotSpec(rows=["region"], formulas=[Formula("f", "typo")])
        )
    with pytest.raises(MissingColumnsError, match="region"):
        browse.find_documents(data, "sales", {"region": 1}, ["id"])
    for invalid_spec in (
        "{",
        "[]",
        {},
        {"layout": {"rows": "shop"}},
        {"layout": {"vals": [{"field": "id", "agg": "x"}]}},
    ):
        with pytest.raises(InputError):
            PivotSpec.from_json(invalid_spec)
    assert browse.preview_source(data, "sales", 3).count() == 3
    assert list(browse.get_field_types(data, "sales").values()) == [
        "number",
        *["string"] * 5,
    ]


def test_wide_csv_has_multilevel_headers_and_locale_aware_order(sales, tmp_path):
    saved_spec = {
        "layout": {
            "rows": ["shop", "item"],
            "cols": ["way"],
            "vals": [{"field": "sum.paid"}],
        },
        "formats": {
            "sum.paid|sum": {"decimals": 1, "currency": '"', "currencyPos": "suffix"}
        },
        "subtotalEnabled": True,
    }
    wide_pivot = build_wide_pivot(
        sales.filter("id <> 3"), PivotSpec.from_json(saved_spec), first_seen_by="id"
    )
    assert read_export_lines(
        export_lines(wide_pivot.csv_lines(), "csv_line", tmp_path)
    ) == [
        '"","","q","p"',
        '"","","sum.paid sum","sum.paid sum"',
        '"a","x","1.0""","0.0"""',
        '"a","y","0.0""","2.5"""',
        '"a 小计","","1.0""","2.5"""',
        '"B","x","0.0""","0.0"""',
        '"B 小计","","0.0""","0.0"""',
        '"汇总","","1.0""","2.5"""',
    ]


def test_row_ordering_by_binary_collation_and_metric(sales):
    def get_row_labels(**options):
        df = build_wide_pivot(
            sales, replace(PIVOT_SPEC, subtotals=False), **options
        ).table()
        return [row.shop + row.item for row in df.orderBy("row_position").collect()]

    assert get_row_labels(collation=BINARY_COLLATION) == ["Bx", "ax", "ay", "Б", ""]
    assert get_row_labels(rank_by=["q", "sum.paid sum"], descending=False) == [
        "Bx",
        "ay",
        "ax",
        "Б",
        "",
    ]


def request(name, layout=None, **overrides):
    spec = layout and json.dumps({"layout": layout})
    action = "save" if layout else "delete"
    return {
        "request": action,
        "ad_kind": "order",
        "profile_name": name,
        "spec": spec,
        **overrides,
    }


def test_replayed_requests_do_not_change_the_store(spark, table, tmp_path):
    later_timestamp = datetime(2025, 9, 2)
    requests = table(
        "pivot_profiles",
        request("gone", {"rows": []}),
        request("kept", {"rows": ["sku"]}, sent_at=later_timestamp),
        request("Kept", {"rows": []}),
        request("gone"),
    )
    store = profiles.ProfileStore(spark, tmp_path)
    for batch_df in (requests.limit(2), requests, requests.filter("event_no = 1")):
        store.apply(batch_df)
    profiles_df = store.newest_first().select("profile_name", "list_position")
    assert collect_rows(profiles_df) == [("kept", 1), ("Kept", 2)]
    assert store.get("order", "kept").rows == ("sku",)
    with pytest.raises(InputError, match="no profile"):
        store.get("order", "gone")


def test_batch_reports_failures_and_writes_results_per_profile(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(profiles, "PROFILES_PER_JOB", 2)
    fields = {
        "a/b": "view_count",
        "A/B": "click_count",
        "broken": "nothing",
        "third": "sku",
    }
    save_requests = [
        request(name, {"vals": [{"field": field}]}) for name, field in fields.items()
    ]
    documents = table(
        "ad_stats", {"ad_kind": "order", "view_count": "5", "click_count": "2"}
    )
    run = profiles.run_profiles(
        profiles.get_active_profiles(table("pivot_profiles", *save_requests)),
        documents,
        tmp_path,
    )
    assert collect_rows(run.result_of("order", "A/B")) == [
        ("order", "A/B", 0, "", "", "click_count sum", 2.0)
    ]
    assert run.results().count() == 3
    assert collect_rows(run.problems) == [
        ("order", "broken", "the pivot's source lacks the columns: nothing")
    ]


def test_invalid_profiles_do_not_abort_run_and_raw_profiles_write_documents(
    table, tmp_path
):
    def make_save_request(name, **settings):
        spec = {"layout": {"vals": [{"field": "money_spent"}]}, **settings}
        return request(name, spec["layout"]) | {"spec": json.dumps(spec)}

    doubling_formula = {"name": "Money_Spent", "expr": "2 * money_spent"}
    requests = table(
        "pivot_profiles",
        make_save_request("other case", formulas=[doubling_formula]),
        make_save_request(
            "raw, other case", formulas=[doubling_formula], viewMode="raw"
        ),
        make_save_request("no name", formulas=[{"name": None, "expr": "1"}]),
        make_save_request("open bracket", filters={"sku": {"$regex": "("}}),
        make_save_request(
            "raw", formulas=[doubling_formula | {"name": "twice"}], viewMode="raw"
        ),
    )
    documents = table(
        "ad_stats", {"ad_kind": "order", "money_spent": "5"}, {"ad_kind": "template"}
    )
    run = profiles.run_profiles(
        profiles.get_active_profiles(requests), documents, tmp_path
    )
    assert collect_rows(run.results().select("profile_name", "metric_value")) == [
        ("other case", 5.0)
    ]
    failed_profiles = {row.profile_name for row in run.problems.collect()}
    assert failed_profiles == {"raw, other case", "no name", "open bracket"}
    assert collect_rows(run.documents_of("order", "raw").select("doc_id", "twice")) == [
        (1, 10.0)
    ]


def test_pivot_batch_scans_source_once(spark, sales):
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rate = Formula("rate", "`sum.paid` / id")
    specs = [
        PIVOT_SPEC,
        replace(
            PIVOT_SPEC, cols=[], metrics=[Metric("id", "max")], filters={"way": "q"}
        ),
        PivotSpec(
            metrics=[Metric("rate")], formulas=[rate], ranges={"rate": (1.25, None)}
        ),
    ]
    renamed_df = sales.withColumnRenamed("sum.paid", "paid")
    batch = PivotBatch(
        renamed_df.mapInArrow(track_rows_read, renamed_df.schema).toDF(*sales.columns)
    )
    for spec in specs:
        batch.add(spec)
    for spec, cells in zip(specs, batch.cells(), strict=True):
        assert_same_rows(cells, collect_rows(compute_pivot_cells(sales, spec)))
    assert rows_read.value == sales.count()

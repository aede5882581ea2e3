"""Tests for user-supplied SQL over stored tables and labelled uploads."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from stallwise.cli import main
from stallwise.errors import InputError
from stallwise.functions.sql_functions import FUNCTIONS
from stallwise.operators.small import create_local_dataframe
from stallwise.plans.sales.lines import CANCELLED_STATUS
from stallwise.plans.uploads.cells import ingest_uploads, union_uploads
from stallwise.plans.uploads.queries import LISTED_VS_PAID_SQL, upload_sql_report
from stallwise.sources.tables import SellerData
from stallwise.sources.views import run_sql
from tests.by_hand import files
from tests.by_hand.cells import day, leading, loose, plain, read_stored_rows, unsigned
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def uploads(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("uploads")
    (folder / "in").mkdir()
    (folder / "in/1_a.csv").write_text(
        "category,units,amount,units\n厨房,2,10,9\n,,4,9\n", "utf-8"
    )
    (folder / "in/2_b.csv").write_text("Units;file_id;category\n3;x;清洁\n", "utf-8")
    return ingest_uploads(spark, f"{folder}/in", f"{folder}/cells")


def test_upload_sql_report_matches_python_reference(spark, rough_dir):
    categories = {}
    sales_totals = defaultdict(lambda: [0.0, 0.0])
    listings = defaultdict(list)
    for product in read_stored_rows(rough_dir, "products"):
        if (product["product_id"] or "").strip():
            categories.setdefault(product["product_id"], product["category"])
    for line in read_stored_rows(rough_dir, "order_lines"):
        in_range = (
            date(2025, 9, 1)
            <= (day(line["processed_at"]) or date.min)
            <= date(2025, 9, 14)
        )
        category = categories.get(line["product_id"])
        if in_range and category and (line["status"] or "").strip() != CANCELLED_STATUS:
            sales_totals[category][0] += plain(line["qty"]) or 0
            sales_totals[category][1] += unsigned(line["shipped_amount"])
    required_columns = ("category", "units", "amount")
    for file_id, column_names, rows in files.uploads(rough_dir):
        for row in rows if set(required_columns) <= set(column_names) else ():
            category, units, amount = (
                row[column_names.index(name)] for name in required_columns
            )
            listings[file_id, category or ""].append((1, leading(units), loose(amount)))

    def safe_divide(a, b):
        return a / b if b else 0.0

    expected = []
    for key, rows in listings.items():
        (count, units, amount), (sold_units, paid_amount) = (
            map(sum, zip(*rows)),
            sales_totals[key[1]],
        )
        ratio = safe_divide(
            safe_divide(amount, units), safe_divide(paid_amount, sold_units)
        )
        expected.append((*key, count, units, amount, sold_units, paid_amount, ratio))
    assert sum(row[-1] > 0 for row in expected) > 100
    assert_same_rows(upload_sql_report(spark, rough_dir), expected)


def test_sql_functions_match_column_functions(spark):
    rng = random.Random(7)
    tokens = [*"0123456789.,-/e+ '\\\t\xa0\n", "2025-08-", "руб"]
    cells = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(2000)),
    ]
    data = SellerData(
        spark, cells=create_local_dataframe(spark, zip(cells), "cell string")
    )
    parsers = {
        name: func.expression
        for name, func in FUNCTIONS.items()
        if len(func.parameters) == 1
    }
    sql_df = run_sql(
        data, f"SELECT {', '.join(f'{name}(cell)' for name in parsers)} FROM cells"
    )
    column_api_df = data["cells"].select(
        *[parse(F.col("cell")) for parse in parsers.values()]
    )
    assert collect_rows(sql_df) == collect_rows(column_api_df)
    arithmetic = (
        "DIV(7, 2), DIV(1, 0), div(1, NULL, -1), IFERROR(double('nan')), IFERROR(2, 5)"
    )
    assert collect_rows(run_sql(data, "SELECT 7 DIV (nvl(2, 3)), 'div(1, 2)'")) == [
        (3, "div(1, 2)")
    ]
    assert collect_rows(run_sql(data, f"SELECT {arithmetic}")) == [
        (3.5, 0.0, -1.0, 0.0, 2.0)
    ]


def test_labelled_uploads_join_stored_tables_without_python_udfs(
    spark, uploads, small_dir, plan_of
):
    data = SellerData(spark, small_dir)
    data.register("weekly_lists", union_uploads(uploads.read(), [1, 2]))
    statement = "SELECT file_id, category, Units, units_2, file_id_2 FROM Weekly_Lists WHERE row_no < :n"
    expected = [
        (1, "厨房", None, "2", None),
        (1, None, None, None, None),
        (2, "清洁", "3", None, "x"),
    ]
    assert_same_rows(run_sql(data, statement, {"n": 3}), expected)
    date_params = {"first_day": date(2025, 9, 1), "last_day": "2025-09-14"}
    assert not re.findall(
        "Python|Arrow|NestedLoop",
        plan_of(run_sql(data, LISTED_VS_PAID_SQL, date_params)),
    )
    with pytest.raises(InputError, match="no upload with the id 3"):
        union_uploads(uploads.read(), [1, 3])


@pytest.mark.parametrize(
    ("statement", "named"),
    [
        ("SELECT * FROM monthly_lists", "monthly_lists"),
        (
            "SELECT * FROM products WHERE EXISTS (SELECT 1 FROM other_view)",
            "other_view",
        ),
        (
            "SELECT * FROM (WITH other_view AS (SELECT 1) TABLE other_view), other_view",
            "other_view",
        ),
        ("WITH other_view AS (TABLE other_view) TABLE other_view", "other_view"),
        ("SELECT * FROM parquet.`/some/folder`", "/some/folder"),
        ("SELECT * FROM IDENTIFIER('other' || '_view')", "IDENTIFIER"),
        ("DROP VIEW other_view", "DROP"),
        ("SELECT * FROM products WHERE record_no = :missing", "missing"),
    ],
)
def test_disallowed_sources_and_statements_raise_descriptive_errors(
    spark, small_dir, statement, named
):
    spark.range(1).createOrReplaceTempView("other_view")
    with pytest.raises(InputError, match=named):
        run_sql(SellerData(spark, small_dir), statement)


def test_sql_cli_command(spark, uploads, small_dir, tmp_path):
    statement = "SELECT sum(loose_number(amount)) * :factor AS total FROM `my list` WHERE units = :u"
    options = [
        "--uploads",
        uploads.path,
        "--label",
        "my list=1",
        "--set",
        "factor=2",
        'u="2"',
    ]
    assert (
        main(
            [
                "sql",
                statement,
                "--data",
                small_dir,
                *options,
                "--output",
                f"{tmp_path}/o",
            ],
            spark,
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/o")) == [(20.0,)]

"""Tests for cell parsers, using fixed examples and random text checked against plain Python."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from stallwise.functions import dates, formatting, json_values, keys, numbers, text
from tests.building import applied
from tests.by_hand import cells

NUMBER_PARSERS = [
    numbers.loose_number,
    numbers.unsigned_number,
    numbers.strict_number,
    numbers.leading_number,
]
EXPECTED_PARSE_RESULTS = {
    None: [0, 0, None, 0],
    "": [0, 0, None, 0],
    "-": [0, 0, None, 0],
    "5782,00": [5782, 5782, 5782, 5782],
    "1 234,56": [1234.56, 1234.56, 1234.56, 1234.56],
    "1\xa0234,56": [1234.56, 1, None, 1234.56],
    "1,234.56": [1234.56, 1.234, None, 1234.56],
    "1.234,56": [1234.56, 1.234, None, 1234.56],
    "1,234,567": [0, 1.234, None, 1.234],
    "-12,5": [-12.5, 12.5, -12.5, -12.5],
    "12 руб.": [12, 12, None, 12],
    "about 12": [12, 12, None, 0],
    "1e3": [13, 1, None, 1000],
}


def assert_matches_examples(spark, function, examples, data_type="string"):
    actual = applied(spark, function, list(examples), data_type)
    assert dict(zip(examples, actual, strict=True)) == examples


def random_texts(tokens, max_tokens):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(4000)
    ]


def test_number_parsers_match_examples(spark):
    assert_matches_examples(
        spark,
        lambda cell: F.array(*[parser(cell) for parser in NUMBER_PARSERS]),
        EXPECTED_PARSE_RESULTS,
    )


@pytest.mark.parametrize("name", ["plain", "strict", "loose", "leading", "unsigned"])
def test_number_parsers_match_reference_on_random_text(spark, name):
    texts = random_texts([*"0112579,,..- \xa0+e\n", "руб"], 7)
    assert_matches_examples(
        spark,
        getattr(numbers, f"{name}_number"),
        {value: getattr(cells, name)(value) for value in texts},
    )


def test_whole_numbers_round_half_to_even(spark):
    assert_matches_examples(
        spark, numbers.whole_number, {"2,5": 2, "3.5": 4, "-0.6": 1, None: 0}
    )


def test_quantity_and_price_parse_commas_differently(spark):
    assert_matches_examples(
        spark,
        numbers.grouped_integer,
        {"1,200": 1200, " -3 ": -3, "2.0": None, "": None},
    )
    assert_matches_examples(
        spark, numbers.comma_decimal, {"1,200": 1.2, "2.0": 2, "1 200": None}
    )


def test_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(2)
    pairs = [
        (Decimal(rng.randint(-(10**8), 10**8)) / 1000, rng.randint(1, 999))
        for _ in range(5000)
    ]
    expected = [
        float((price * qty).quantize(Decimal(".01"), ROUND_HALF_UP))
        for price, qty in pairs
    ]
    amounts = [float(price) * qty for price, qty in pairs]
    assert applied(spark, numbers.round_half_away, amounts, "double") == expected
    assert_matches_examples(
        spark,
        numbers.round_half_away,
        {1000.005 - 1000: 0.01, 0.004999999: 0, None: None},
        "double",
    )


def test_money_sum_preserves_precision(spark):
    df = spark.range(300_000).selectExpr(
        "0.1D AS dime", "1e-9D AS speck", "double(NULL) AS none"
    )
    tenths_sum, tiny_values_sum, nulls_sum = df.agg(
        *map(numbers.money_sum, df.columns)
    ).first()
    assert (tenths_sum, tiny_values_sum, nulls_sum) == (30_000, pytest.approx(3e-4), 0)


def test_invalid_divisors_and_non_finite_values_return_defaults(spark):
    assert_matches_examples(
        spark, partial(numbers.days_of_cover, F.lit(-10)), {3: -3, 0: 0, None: 0}, "int"
    )
    assert_matches_examples(
        spark,
        partial(numbers.ratio_or_zero, F.lit(9)),
        {2: 4.5, 0: 0, -1: 0, None: 0},
        "int",
    )
    edge_cases = [math.nan, -math.inf, None, 2.0]
    assert applied(
        spark, lambda n: numbers.finite_or(n, -1.0), edge_cases, "double"
    ) == [-1, -1, -1, 2]


def test_date_parser_matches_reference_on_random_text(spark):
    texts = random_texts(
        ["2025-", "2024.", "0000-", "2/", "12-", "29", "3", "1", " ", "13."], 6
    )
    assert sum(map(bool, map(cells.day, texts))) > 100
    assert_matches_examples(
        spark, dates.day_of, {value: cells.day(value) for value in texts}
    )


def test_any_day_parses_epochs_and_day_first_dates(spark):
    expected_date = date(2025, 8, 1)
    valid = dict.fromkeys(
        ["2025.8.1 10:00", " 01.08.2025", "1754006400", "1754092799999.0"],
        expected_date,
    )
    invalid = dict.fromkeys(
        ["20250801", "31.02.2025", "1.8.2025", "9" * 12, "9" * 30, "", None]
    )
    assert_matches_examples(spark, dates.any_day, valid | invalid)


def test_date_conversions_use_given_time_zone(spark):
    day = date(2025, 3, 9)
    midnight_ms = 1_741_449_600_000
    start_of_day = partial(dates.midnight_ms, zone="Asia/Taipei")
    assert_matches_examples(spark, start_of_day, {day: midnight_ms, None: None}, "date")
    dates_by_epoch_ms = {
        midnight_ms: day,
        midnight_ms - 1: date(2025, 3, 8),
        2**62: None,
        None: None,
    }
    assert_matches_examples(
        spark,
        lambda ms: dates.to_local_date(ms, "Asia/Taipei"),
        dates_by_epoch_ms,
        "bigint",
    )
    assert_matches_examples(
        spark, dates.slash_day, {day: "2025/3/9", None: None}, "date"
    )
    assert_matches_examples(
        spark,
        dates.dotted_to_iso,
        {"20.08.2025": "2025-08-20", "1.2": "1.2", "1.2.-3": "1.2.-3"},
    )


def test_clean_id_normalizes_spreadsheet_formatting(spark):
    long_id = "12345678901234567890123"
    examples = {
        "123.0": "123",
        "1.2e3": "1200",
        " A-1 ": "A-1",
        "\xa0": None,
        long_id: long_id,
    }
    assert_matches_examples(spark, keys.clean_id, examples)
    texts = random_texts([*"0019..- ", "e1"], 4)
    assert_matches_examples(
        spark,
        keys.clean_id,
        {value: cells.clean_id(value) for value in texts if len(value) < 5},
    )


def test_text_key_normalization(spark):
    assert_matches_examples(
        spark, keys.warehouse_key, {" ормёнск\xa0 ХАБ_1\t": "ОРМЕНСК ХАБ_1", " ": None}
    )
    assert_matches_examples(
        spark,
        keys.barcode_product_id,
        {'"OZN12"': "12", "OZNOZN1": "OZN1", "ozn1": "ozn1"},
    )
    assert_matches_examples(spark, keys.clean_text, {" a\xa0b ": "ab", "\xa0": None})
    assert_matches_examples(
        spark, text.is_filled, {"\xa0\t": False, None: False, " a": True}
    )


def test_row_hash_delimiters_and_null_handling(spark):
    rows = [["ё", None, "c"]]

    def compute_hash(hash_function):
        (digest,) = applied(
            spark, lambda r: hash_function([r[0], r[1], r[2]]), rows, "array<string>"
        )
        return digest

    assert compute_hash(keys.row_hash) == cells.md5(["ё||c"], "")
    assert compute_hash(keys.run_on_hash) == cells.md5(["ёNonec"], "")


def test_number_formats(spark):
    format_roubles = formatting.NumberFormat(suffix="₽").text
    assert_matches_examples(
        spark,
        format_roubles,
        {12345.595: "12,345.60₽", -0.001: "0.00₽", math.inf: "", None: ""},
        "double",
    )
    format_whole_yuan = formatting.NumberFormat(
        decimals=0, thousands=False, prefix="¥"
    ).text
    assert_matches_examples(spark, format_whole_yuan, {1234.5: "¥1235"}, "double")
    shortest_examples = {
        1098.0: "1098",
        12.5: "12.5",
        -0.0: "0",
        1e-7: "0.0000001",
        12345678.9: "12345678.9",
    }
    shortest_examples |= {1e21: "1" + "0" * 21, math.inf: None, None: None}
    assert_matches_examples(
        spark, formatting.shortest_text, shortest_examples, "double"
    )
    assert_matches_examples(
        spark,
        lambda number: F.to_json(formatting.shortest_number(number)),
        shortest_examples,
        "double",
    )


def test_is_json_accepts_only_a_single_value(spark):
    valid = dict.fromkeys(["7", " [1, 2] ", '"a"', "null"], True)
    invalid = dict.fromkeys(
        ["7 days", "1,2", "1]", "1}", '1,"a":2', "", "007", None], False
    )
    assert_matches_examples(spark, json_values.is_json, valid | invalid)


def test_extracts_rich_text_from_sheet_values(spark):
    examples = {
        "5": ["5"],
        "null": [],
        '[{"type":"x"},{"text":"a"},true,null]': ["a", "true"],
        '{"text":"t","value":["v"]}': ["t"],
        '{"value":[{"text":"a"},2],"name":"n"}': ["a", "2"],
        '{"value":[],"label":"l","title":"t"}': ["t"],
        '{"other":1}': [],
    }
    assert_matches_examples(
        spark, lambda cell: json_values.extract_rich_texts(F.parse_json(cell)), examples
    )

"""Tests that nested document filters match a row-by-row reference implementation."""

from __future__ import annotations

import json
import random
import re
from functools import reduce

import pytest

from stallwise.errors import InputError, MissingColumnsError
from stallwise.operators.filters import build_document_filter
from stallwise.operators.small import create_local_dataframe
from stallwise.plans.pivots import queries
from stallwise.plans.pivots.search import search_records, search_rows
from stallwise.sources.tables import read_table
from tests.by_hand import answers, documents
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows, collect_rows

SCALARS = [None, True, False, 0, 1, 1.0, 2.5, 100, "1", "100", "a", "A", ""]
KEYS = ["a", "b", "c d", "0"]


def find_matching_indices(table, items, filters):
    """Return the sorted, zero-based indices of the items matching each filter."""
    page = table("api_responses", {"kind": "record_page", "body": {"items": items}})
    named_filters = {str(n): json.dumps(spec) for n, spec in enumerate(filters)}
    rows = collect_rows(
        search_records(page, named_filters).matches.select("filter_name", "item_no")
    )
    return [
        sorted(item_no - 1 for name, item_no in rows if name == key)
        for key in named_filters
    ]


def random_value(chance, depth):
    shape = chance.choice("ssloo" if depth else "s")
    if shape == "l":
        return [random_value(chance, depth - 1) for _ in range(chance.randint(0, 3))]
    if shape == "o":
        return {key: random_value(chance, depth - 1) for key in chance.sample(KEYS, 3)}
    return chance.choice(SCALARS)


def random_tests(chance, depth):
    operand_factories = {
        **dict.fromkeys(["$eq", "$ne"], lambda: random_value(chance, 1)),
        **dict.fromkeys(
            ["$in", "$nin", "$all"],
            lambda: chance.sample(SCALARS, chance.randint(1, 2)),
        ),
        **dict.fromkeys(
            documents.COMPARISON_OPERATORS, lambda: chance.choice(SCALARS[1:])
        ),
        "$exists": lambda: chance.random() < 0.5,
        "$size": lambda: chance.randint(0, 3),
        "$type": lambda: chance.choice(["null", *documents.JSON_TYPE_NAMES.values()]),
        "$regex": lambda: chance.choice(["^1", "a"]),
    }
    if depth:
        operand_factories["$not"] = lambda: random_tests(chance, depth - 1)
        operand_factories["$elemMatch"] = lambda: chance.choice(
            [random_tests, random_filter]
        )(chance, 0)
    return {
        name: operand_factories[name]()
        for name in chance.sample(list(operand_factories), chance.choice([1, 1, 2]))
    }


def random_filter(chance, depth):
    if depth and chance.random() < 0.2:
        return {
            chance.choice(["$and", "$or", "$nor"]): [
                random_filter(chance, 0) for _ in "ab"
            ]
        }
    return {
        ".".join(chance.choices(KEYS, k=chance.randint(1, 2))): random_tests(
            chance, depth
        )
    }


def test_random_filters_on_random_documents(table):
    rng = random.Random(3)
    items = [
        {key: random_value(rng, 3) for key in rng.sample(KEYS, 3)} for _ in range(300)
    ]
    filters = [random_filter(rng, 2) for _ in range(50)]
    expected = [
        [n for n, item in enumerate(items) if documents.matches(item, f)]
        for f in filters
    ]
    assert sum(0 < len(indices) < len(items) for indices in expected) > 30
    for spec, actual_indices, expected_indices in zip(
        filters, find_matching_indices(table, items, filters), expected
    ):
        assert actual_indices == expected_indices, spec


def test_filters_handle_nulls_missing_fields_mixed_types_and_arrays(table):
    values = [
        None,
        1,
        True,
        "1",
        [],
        [1, None],
        [{"k": 1, "m": 2}, {"k": 2}],
        {"k": [1]},
        2**60 + 1,
    ]
    items = [{}, *({"v": value} for value in values)]
    cases = [
        ({"v": None}, [0, 1, 6]),
        ({"v": {"$exists": True, "$eq": None}}, [1, 6]),
        ({"v": {"$exists": False}}, [0]),
        ({"v": 1}, [2, 6]),
        ({"v": {"$in": [True, 2**60]}}, [3]),
        ({"v": {"$not": {"$gte": 1}}}, [0, 1, 3, 4, 5, 7, 8]),
        ({"v.k": 1, "V": None}, [7, 8]),
        ({"v.k": 2, "v.m": 2}, [7]),
        ({"v": {"$elemMatch": {"k": 2, "m": 2}}}, []),
        ({"v": {"$elemMatch": {"m": {"$exists": False}}}}, [7]),
        ({"v.1.k": 2}, [7]),
        ({"v": {"$all": [1]}}, [6]),
        (
            {"$nor": [{"v": {"$size": 2}}, {"v": {"$type": "number"}}]},
            [0, 1, 3, 4, 5, 8],
        ),
        ({"v": {"k": [1.0]}}, [8]),
        ({"v": {"$near": 1}}, []),
    ]
    assert find_matching_indices(table, items, [spec for spec, _ in cases]) == [
        indices for _, indices in cases
    ]


def test_long_paths_deep_nesting_and_long_lists(table):
    def build_nested(wrap, leaf, levels):
        return reduce(lambda inner, _: wrap(inner), range(levels), leaf)

    items = [
        build_nested(lambda inner: {"a": [inner]}, 7, levels) for levels in (1, 9, 60)
    ]
    cases = [
        ({".".join("a" * 60): 7}, [2]),
        (build_nested(lambda inner: {"a": {"$elemMatch": inner}}, {"a": 7}, 8), [1]),
        (build_nested(lambda inner: {"$nor": [inner]}, {"a": 7}, 41), [1, 2]),
        ({"a": {"$in": list(range(7, 1500))}}, [0]),
    ]
    assert find_matching_indices(table, items, [spec for spec, _ in cases]) == [
        indices for _, indices in cases
    ]


def test_paths_resolve_in_json_strings_and_nested_columns(spark):
    rows = [
        (1, '{"Bid": 20}', ["a", "b"], [{"name": "x"}]),
        (2, '{"Bid": "30", "Bid": [5, 25]}', ["b"], []),
        (3, '{"Bid": "30"}', None, [{"name": None}]),
        (4, '[{"Bid": 30}]', [], None),
        (5, '{"Bid": 30} and more', ["b", "a", None], None),
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "id int, extra string, tags array<string>, `a.b` array<struct<name: string>>",
    )
    filters = {
        "bid": {"extra.Bid": {"$gte": 20}},
        "both": {"tags": {"$all": ["a", "b"]}, "id": {"$not": {"$lt": 2}}},
        "neither": {
            "$nor": [{"a.b.name": "x"}, {"tags": {"$size": 0}}, {"extra.Bid": "30"}]
        },
    }
    expected = [("bid", 1), ("bid", 2), ("both", 5), ("neither", 2), ("neither", 5)]
    assert_same_rows(search_rows(df, filters).select("filter_name", "id"), expected)
    with pytest.raises(MissingColumnsError, match="other.Bid"):
        build_document_filter({"other.Bid": 1}, df.schema)
    with pytest.raises(InputError, match="'cut' is not valid JSON"):
        search_rows(df, {"cut": '{"id":'})


def test_nested_document_search_matches_reference(spark, rough_dir):
    expected, unreadable = [], []
    for response, body in answers.answers(rough_dir, "record_page"):
        unreadable += [(response["response_id"],)] * (body is None)
        for n, item in enumerate(answers.extract_entries(response, body), 1):
            for name, spec in json.loads(queries.RECORD_SEARCH_FILTERS).items():
                candidate_row = (
                    name,
                    response["response_id"],
                    n,
                    answers.text(item, "record_id"),
                )
                expected += [candidate_row] * documents.matches(item, spec)
    ((name, spec),) = json.loads(queries.AD_SEARCH_FILTERS).items()
    for row in read_stored_rows(rough_dir, "ad_stats"):
        try:
            extra = json.loads(row["extra"] or "")
        except ValueError:
            continue
        if isinstance(extra, dict) and documents.matches({"extra": extra}, spec):
            expected.append((name, row["doc_id"], 0, None))
    assert len({row[0] for row in expected}) == 8
    assert_same_rows(queries.nested_document_search(spark, rough_dir), expected)
    pages = search_records(
        read_table(spark, rough_dir, "api_responses"), {}
    ).unreadable_pages
    assert_same_rows(pages.select("response_id"), unreadable)


def test_filters_scan_each_source_once_without_python_udfs_or_joins(
    spark, small_dir, plan_of
):
    plan = plan_of(queries.nested_document_search(spark, small_dir))
    assert plan.count("ReadSchema") == 2 and not re.findall("Python|Join", plan)
    assert "ReadSchema: struct<doc_id:bigint,extra:string>" in plan

"""Tests for column helpers, day arguments, deduplication, ordering, joins and graph components."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stallwise.errors import InputError, MissingColumnsError, MissingDaysError
from stallwise.operators import columns, days, joins
from stallwise.operators.components import find_connected_components
from stallwise.operators.dedup import first_per_key, last_per_key
from stallwise.operators.lookback import LookbackSpec
from stallwise.operators.ordering import with_row_number, paginate
from stallwise.operators.small import create_local_dataframe, collect_settings_rows
from tests.comparing import assert_same_rows, collect_rows

AUGUST = days.day_range("2025-08-01", "2025-08-31")


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic execution at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="the input lacks the columns: a, b"):
        columns.require_columns(spark.range(1), ["a", "id", "b"], "the input")


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\n ${spark.app.name} \" ё\n%_"
    assert spark.range(1).selectExpr(columns.to_sql_literal(text)).first()[0] == text


def test_casting_filling_and_summing_columns(spark):
    df = create_local_dataframe(
        spark, [("3", math.nan), ("many", 2.0)], "`a.b` string, c double"
    )
    typed_df = columns.try_cast_columns(df, {"a.b": "int", "absent": "int"})
    filled_df = columns.fill_missing_with_zero(
        typed_df, {"a.b": "int", "c": "double", "d": "bigint"}
    )
    assert_same_rows(filled_df, [(3, 0.0, 0), (0, 2.0, 0)])
    assert_same_rows(
        filled_df.select(columns.row_sum(filled_df.columns)), [(3.0,), (2.0,)]
    )
    totals = columns.running_totals(
        {name: F.lit(n) for name, n in zip("wxyz", (3, 0, 2, 5), strict=True)}
    )
    assert tuple(df.select(*totals.values()).first()) == (3, 3, 5, 10)


def test_flattening_and_hiding_columns(spark):
    df = spark.range(1).selectExpr(
        "array(1, NULL, 2) AS List", "map('k', 1) AS map", "double('inf') AS last"
    )
    assert collect_rows(columns.flatten_values(df)) == [("1, 2", '{"k":1}', None)]
    assert columns.select_visible_columns(df, hidden=["last"], search="l").columns == [
        "List"
    ]


def test_day_arguments():
    assert (
        days.parse_days("['2025/8/2', '2025-08-01 10:00', '2025.08.02']") == AUGUST[:2]
    )
    assert days.values_by_day(AUGUST[1::-1], [30, 40]) == {AUGUST[0]: 30, AUGUST[1]: 40}
    for invalid_days in ("2025-02-30", "soon", []):
        with pytest.raises(InputError):
            days.parse_days(invalid_days)
    with pytest.raises(InputError, match="2 days but 1 values"):
        days.values_by_day(AUGUST[:2], [30])
    with pytest.raises(MissingDaysError, match="2025-08-02"):
        days.values_by_day(AUGUST[:2], {"2025-08-01": 30})


def test_day_selection_edge_cases():
    reversed_window = {"start": "2025-08-03", "end": "2025-08-01"}
    assert days.DaySelection(**reversed_window).selected() == AUGUST[:3]
    assert days.DaySelection(**reversed_window, swap_reversed=False).selected() == []
    assert days.DaySelection(days_back=1).selected() == [date.today() - timedelta(1)]
    with pytest.raises(InputError, match="no valid day"):
        days.DaySelection(["soon"]).selected()


def test_rows_are_distributed_evenly_across_days(spark):
    expected = [
        (row_count, AUGUST[day_count - 1], position, day)
        for row_count in range(1, 14)
        for day_count in range(1, 7)
        for position, day in enumerate(
            sorted(AUGUST[n % day_count] for n in range(row_count)), 1
        )
    ]
    df = create_local_dataframe(
        spark, [row[:3] for row in expected], "rows int, last date, position int"
    )
    assigned_day = days.assign_day_by_position(
        df["position"], df["rows"], F.lit(AUGUST[0]), df["last"]
    )
    assert_same_rows(df.select("*", assigned_day), expected)


def test_deduplication_keeps_one_whole_row_per_key(spark):
    rows = [(None, 2, "late"), (None, 1, None), ("a", None, "unordered"), ("a", 5, "x")]
    df = create_local_dataframe(
        spark, rows, "key string, place int, cell string"
    ).repartition(3)
    first_df = first_per_key(df, ["key"], ["place"], copies=F.count("*"))
    assert_same_rows(first_df, [(None, 1, None, 2), ("a", None, "unordered", 2)])
    assert_same_rows(last_per_key(df, ["key"], ["place"]), [rows[0], rows[3]])


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_across_partitions(spark):
    numbered_df = with_row_number(
        spark.range(5000).repartition(5), [F.desc("id")], "place"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df) == [
        (5000 - position, position) for position in range(1, 5001)
    ]
    assert with_row_number(spark.range(0), ["id"], "place").isEmpty()


def test_pagination(spark):
    assert collect_rows(paginate(spark.range(9), ["id"], skip=2, limit=2)) == [
        (2,),
        (3,),
    ]
    assert collect_rows(paginate(spark.range(9), ["id"], skip=7)) == [(7,), (8,)]


def test_oversized_settings_raise_instead_of_truncating(spark):
    with pytest.raises(InputError, match="more than 3 rules"):
        collect_settings_rows(spark.range(4), 3, "rules")


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("hot", ["'it\\'s hot'", "NULL"])
def test_salted_join_reduces_skew_and_matches_left_join(spark, hot):
    fact_df = spark.range(30_000).selectExpr(
        "id", f"IF(id % 2 = 0, {hot}, string(id % 1000)) AS key"
    )
    dimension_df = fact_df.filter("id < 500").groupBy("key").count()
    joined_df = joins.salted_join(fact_df, dimension_df, "key", ["id"])
    assert_same_rows(joined_df, collect_rows(fact_df.join(dimension_df, "key", "left")))
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("count"))
        .collect()
    )
    assert max(size for _, size, _ in partition_sizes) < 9000


@pytest.mark.parametrize("most", [10, 2])
def test_cross_join_axis_returns_all_pairs_for_any_axis_size(spark, most):
    axis_df = create_local_dataframe(spark, [("x",), (None,), ("z",)], "region string")
    expected = [(n, region) for n in range(2) for region in ("x", None, "z")]
    assert_same_rows(joins.cross_join_axis(spark.range(2), axis_df, most), expected)
    assert joins.cross_join_axis(spark.range(2), axis_df.limit(0), most).isEmpty()


@pytest.mark.parametrize("most", [10, 1])
def test_lookup_is_fully_joined_regardless_of_broadcast_limit(spark, most):
    lookup_df = create_local_dataframe(
        spark, [(0, "zero"), (2, "two")], "id bigint, name string"
    )
    joined_df = joins.broadcast_or_salted_join(
        spark.range(3), lookup_df, "id", ["id"], most
    )
    assert_same_rows(joined_df, [(0, "zero"), (1, None), (2, "two")])


def test_join_on_normalised_keys(spark):
    left_df = create_local_dataframe(
        spark,
        [("2025/8/1", "123.0", "a"), (None, None, "b")],
        "date string, sku string, note string",
    )
    rows = [(None, 1_754_006_400_000, 123, "A"), (None, None, None, "B")]
    right_df = create_local_dataframe(
        spark, rows, "day_text string, day_ms bigint, item_id int, note string"
    )
    left_keys = {"day": "date", "product": "sku"}
    right_keys = {"day": ["absent", "day_text", "day_ms"], "product": "item_id"}

    def join_notes(left_keys, right_keys, normalisers=None):
        left_keyed = joins.with_normalised_keys(left_df, left_keys, normalisers)
        right_keyed = joins.with_normalised_keys(right_df, right_keys, normalisers)
        return left_keyed.join(right_keyed, list(left_keys), "left").select(
            *left_keys, left_keyed.note, right_keyed.note
        )

    expected = [(AUGUST[0], "123", "a", "A"), (None, None, "b", None)]
    assert_same_rows(join_notes(left_keys, right_keys), expected)
    joined_by_note = join_notes({"k": "note"}, {"k": "note"}, {"note": F.upper})
    assert_same_rows(joined_by_note, [("A", "a", "A"), ("B", "b", "B")])


def test_full_outer_join_keeps_both_key_columns(spark):
    joined_df = joins.full_outer_join(spark.range(2), spark.range(1, 3), ["id"])
    assert_same_rows(joined_df, [(0, None), (1, 1), (None, 2)])


@pytest.mark.parametrize("targets", [AUGUST[9:10], AUGUST[4:20:5], AUGUST], ids=len)
def test_lookback_matches_reference(spark, targets):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(AUGUST), rng.randint(-30, 90) / 10)
        for _ in range(40)
    ]
    expected = []
    for key in ("a", "b", None):
        for target in targets:
            values_by_age = [
                [v for k, d, v in rows if k == key and (target - d).days == age]
                for age in range(-2, 6)
            ]
            future, past = values_by_age[:2], values_by_age[2:]
            if any(past[:4]):
                sums = [
                    sum(map(sum, window), 0.0)
                    for window in (past[:1], past[:4], future)
                ]
                expected.append(
                    (
                        key,
                        target,
                        *sums[:2],
                        max(sum(day) for day in past if day),
                        sums[2],
                    )
                )
    df = create_local_dataframe(spark, rows, "key string, day date, value double")
    assert_same_rows(
        LookbackSpec([1, 4], peak_days=6, days_ahead=2).measure(df, ["key"], targets),
        expected,
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(900, n) for n in range(200, 800)],
        (950, 950),
    ]
    components_df = find_connected_components(
        create_local_dataframe(spark, edges, "node int, other int")
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 800), 900]
    ]
    assert_same_rows(components_df, expected)

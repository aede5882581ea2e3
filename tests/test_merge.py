"""Tests that field-level merges match applying the patches sequentially."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stallwise.operators.merge import (
    SET_BY_COLUMN,
    FieldMergeSpec,
    build_merge_count_aggregates,
)
from stallwise.operators.small import create_local_dataframe
from tests.comparing import assert_same_rows

FIELD_MERGE = FieldMergeSpec(["key"], {"row": ["name"], "a": ["a"], "b": ["b"]})


@pytest.fixture(scope="module")
def history():
    """Generate patches with sparse source IDs so that each key spans many source ranges."""
    rng = random.Random(5)
    return [
        (
            source,
            position,
            rng.choice(["hot", "hot", None, f"k{source}"]),
            rng.choice("xxxy"),
            {name: rng.choice([1, 1, None]) for name in "ab" if rng.random() < 0.3},
        )
        for source in sorted(rng.sample(range(20_000), 80))
        for position in range(1, 4)
    ]


def make_patches(spark, history):
    schema = "source bigint, place int, key string, name string, cells map<string,int>"
    df = create_local_dataframe(spark, history, schema).repartition(3)
    values = {name: F.try_element_at("cells", F.lit(name)) for name in "ab"}
    present = {name: F.map_contains_key("cells", name) for name in "ab"}
    return FIELD_MERGE.patches(df, ("source", "place"), values, present)


def replay_history(history):
    table, effects = {}, []
    for _, _, key, name, updates in history:
        before = table.get(key)
        table[key] = (
            (before or dict.fromkeys(["name", "a", "b"])) | {"name": name} | updates
        )
        effects.append(
            (key, before is None, before is not None and before != table[key])
        )
    return [(key, *row.values()) for key, row in table.items()], effects


def test_merge_handles_out_of_order_and_duplicate_patches(spark, history):
    early_df = make_patches(spark, history[:150])
    late_df = make_patches(spark, history[100:])
    merged_df = FIELD_MERGE.merge(
        FIELD_MERGE.merge(late_df.limit(0), late_df), early_df
    )
    assert_same_rows(merged_df.drop(SET_BY_COLUMN), replay_history(history)[0])


def test_merge_effects_are_computed_against_existing_rows(spark, history):
    early_df = make_patches(spark, history[:100])
    late_df = make_patches(spark, history[100:])
    effects_df = FIELD_MERGE.effects(
        FIELD_MERGE.merge(early_df.limit(0), early_df), late_df
    )
    assert Counter(map(tuple, effects_df.collect())) == Counter(
        replay_history(history)[1][100:]
    )


def test_replayed_patches_modify_no_rows(spark, history):
    patches = make_patches(spark, history)
    totals = FIELD_MERGE.effects(
        FIELD_MERGE.merge(patches.limit(0), patches), patches
    ).agg(*build_merge_count_aggregates())
    assert tuple(totals.first()) == (len(history), 0, len(history), 0)

"""Tests for the array, tokenization and DataFrame helpers."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwise.llm.arrays import (
    slices_by_cost,
    factorize_hashes,
    encode_varints,
    decode_varints,
)
from stallwise.llm.frames import with_prefix_sum
from stallwise.llm.linking import connected_components
from stallwise.llm.words import WHITESPACE, TokenizedTexts
from stallwise.operators.small import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import split_on_whitespace

examples = settings(deadline=None, database=None, derandomize=True)


@examples
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip_per_row(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    encoded = encode_varints(values, np.array([len(row) for row in rows], np.int64))
    assert [
        decode_varints(encoded[n : n + 1]).tolist() for n in range(len(rows))
    ] == rows


@examples
@given(st.lists(st.text("aAb\x00é \n", max_size=60)))
def test_tokens_match_reference_and_share_hashes_only_when_equal(texts):
    tokenized = TokenizedTexts.split(pa.array(["skipped", *texts])[1:], WHITESPACE)
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert tokenized.spelled().cast(pa.string()).to_pylist() == expected
    assert tokenized.per_text.tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@examples
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_factorize_hashes_matches_numpy_unique_even_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    for actual, expected in zip(
        factorize_hashes(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


def test_element_over_cost_limit_gets_its_own_slice():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in slices_by_cost(np.array([2, 2, 9, 0, 4, 1]), 4)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_prefix_sum_accumulates_across_partitions(spark):
    amounts = [n * 7 % 11 for n in range(500)]
    df = create_local_dataframe(
        spark, reversed(list(enumerate(amounts))), "place long, amount long"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = with_prefix_sum(df, ["place"], "amount", "before")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(actual, zip(range(500), amounts, accumulate(amounts, initial=0)))


def test_connected_components_merge_across_partitions(spark):
    edges = [(n * 37 % 101, (n + 1) * 37 % 101) for n in range(100)] + [(200, 201)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "node long, other long").coalesce(3)
    )
    assert_same_rows(actual, [*((n, 0) for n in range(1, 101)), (201, 200)])

"""Tests that selecting rows to insert by row position matches deduplicating full rows."""

from __future__ import annotations

import pytest

from stallwise.operators import membership
from stallwise.sinks.tables import AppendTable, InsertCounts
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "most_words", [0, membership.FILTER_WORDS], ids=["shuffled", "broadcast"]
)
def test_inserts_first_row_for_each_new_hash(spark, tmp_path, monkeypatch, most_words):
    monkeypatch.setattr(membership, "FILTER_WORDS", most_words)
    df = spark.range(300).selectExpr(
        "id", "-id AS rank", "string(nullif(id % 200, 0)) AS digest"
    )
    table = AppendTable(spark, f"{tmp_path}/table")
    table.append(df.filter("id = 1"))
    counts = table.insert_if_absent(df, "digest", ["rank"], place="id")
    assert counts == InsertCounts(
        300, 298, 199, existing_in_db=1, to_insert=296, inserted=198
    )
    expected = {1, *range(100, 300)} - {200, 201}
    assert_same_rows(table.read().select("id"), [(n,) for n in expected])

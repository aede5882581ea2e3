"""Tests that the built-in queries match their reference SQL, even when shuffle output is lost."""

from __future__ import annotations

import duckdb
import pytest

from stallwise.llm import plain_sql, queries
from tests.comparing import assert_same_rows
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_line_removal,
        queries.benchmark_overlap,
        queries.near_duplicate_groups,
        queries.top_collocations,
        queries.embedding_clusters,
    ],
)
def test_query_matches_reference_sql(spark, samples, query):
    data_dir = str(samples / "sf0.01")
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(getattr(plain_sql, query.__name__.upper()))
        with losing_shuffle_output(spark):
            actual = query(spark, data_dir)
            assert_same_rows(actual, expected.fetchall())
        assert actual.columns == expected.columns

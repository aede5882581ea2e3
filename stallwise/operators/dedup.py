"""Deduplicate rows by key.

Uses aggregations rather than window functions: with map-side partial aggregation, each task
shuffles one row per key regardless of the number of duplicates. Null is treated as a regular key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions import ColumnOrName
from stallwise.operators.columns import named, quoted


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first), plus aggregates over its rows."""
    return _deduplicate_by_key(df, keys, F.min_by, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus aggregates over its rows."""
    return _deduplicate_by_key(df, keys, F.max_by, order_by, aggregates)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_columns = [quoted(name) for name in df.columns if name not in keys]
    selected_row = select_row(F.struct(*non_key_columns), F.struct(*order_by))
    aggregated_df = df.groupBy(*map(quoted, keys)).agg(
        *named(_chosen=selected_row, **aggregates)
    )
    columns = [
        quoted(name) if name in keys else f"_chosen.{quoted(name)}"
        for name in df.columns
    ]
    return aggregated_df.select(*columns, *aggregates)

"""Join helpers for handling data skew and normalising join keys."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, NumericType, StructField, StructType

from stallwise.errors import InputError, MissingColumnsError
from stallwise.functions.dates import any_day, epoch_to_date
from stallwise.functions.keys import clean_id, clean_text
from stallwise.operators.columns import quoted, to_sql_literal, with_computed_columns
from stallwise.operators.ordering import with_row_number
from stallwise.operators.small import create_local_dataframe, collect_if_small

Normaliser = Callable[[Column], Column]

SALT_COLUMN = "_salt"
MAX_HOT_KEYS = 1_000
MAX_SKETCH_KEYS = 6_000
MIN_ROWS_PER_SALT = 16
MAX_BROADCAST_ROWS = 10_000

# Keywords in a column name that identify it as a date or a product ID.
DATE_KEYWORDS = {"date", "day", "日期"}
ID_KEYWORDS = {"sku", "id"}


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salts for each hot value (as a string, or null) of a join key."""

    ways: Mapping[str | None, int]

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> SaltingPlan:
        """Choose salt counts so that no salted key exceeds a quarter of an average partition.

        Makes a single pass over the key column using a fixed-size frequent-items sketch. The plan
        only affects partitioning, so an inaccurate estimate cannot change the join result.
        """
        spark = df.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        keys_df = df.selectExpr(f"string({quoted(key)}) AS key")
        total_rows, frequent_keys = (
            keys_df.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))
            .selectExpr(
                "count(*)", f"approx_top_k(key, {MAX_HOT_KEYS}, {MAX_SKETCH_KEYS})"
            )
            .first()
        )
        rows_per_salt = max(total_rows / num_partitions / 4, MIN_ROWS_PER_SALT)
        salt_counts = {
            value: math.ceil(count / rows_per_salt) for value, count in frequent_keys
        }
        return cls(
            {
                value: num_salts
                for value, num_salts in salt_counts.items()
                if num_salts > 1
            }
        )

    def scatter(
        self, df: DataFrame, key: str, hash_columns: Sequence[str]
    ) -> DataFrame:
        """Assign each row one of its key's salts by hashing ``hash_columns``."""
        return df.withColumn(
            SALT_COLUMN, F.pmod(F.xxhash64(*hash_columns), self._ways(key)).cast("int")
        )

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._ways(key) - 1))
        )

    def _ways(self, key: str) -> Column:
        key_sql = f"string({quoted(key)})"
        salt_counts = {
            to_sql_literal(value): num_salts
            for value, num_salts in self.ways.items()
            if value is not None
        }
        cases = [f"WHEN {key_sql} IS NULL THEN {self.ways.get(None, 1)}"]
        if salt_counts:
            entries = ", ".join(
                f"{value}, {num_salts}" for value, num_salts in salt_counts.items()
            )
            cases.append(
                f"WHEN {key_sql} IN ({', '.join(salt_counts)}) THEN map({entries})[{key_sql}]"
            )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    hash_columns: Sequence[str],
    how: str = "left",
    salting: SaltingPlan | None = None,
) -> DataFrame:
    """Join fact rows to a dimension of any size, salting hot keys to mitigate skew.

    Fact rows with a hot key are spread across tasks, and only that key's dimension rows are
    replicated. Salts are hash-based, so partitioning is deterministic when a task is recomputed.
    Pass ``salting`` if the hot keys are cheaper to measure on another DataFrame.
    """
    if how not in ("left", "inner"):
        raise InputError(f"a lookup is a left or an inner join, not {how!r}")
    salting = salting or SaltingPlan.measure(fact_df, key)
    if not salting.ways:
        return fact_df.join(dimension_df, key, how)
    salted_df = salting.scatter(fact_df, key, hash_columns)
    return salted_df.join(
        salting.replicate(dimension_df, key), [key, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def broadcast_or_salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    hash_columns: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join a dimension by broadcast if small (the usual case), else by :func:`salted_join`."""
    rows = collect_if_small(dimension_df, max_broadcast_rows)
    if rows is None:
        return salted_join(fact_df, dimension_df, key, hash_columns)
    local_dimension_df = create_local_dataframe(
        fact_df.sparkSession, rows, dimension_df.schema
    )
    return fact_df.join(F.broadcast(local_dimension_df), key, "left")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left or inner join in which null keys match each other."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        F.equal_null(quoted(key), alias) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str = "_right"
) -> DataFrame:
    """Perform a full outer join, keeping both sides' keys so that a null marks a missing side."""
    right_aliases = {key: key + suffix for key in keys}
    join_conditions = [
        F.col(quoted(key)) == F.col(quoted(alias))
        for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_conditions, "full")


def cross_join_axis(
    df: DataFrame, axis_df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Cross join with a report axis, such as the delivery regions.

    Rows are exploded within their partitions and joined to the axis by row number. An axis of up
    to ``max_broadcast_rows`` rows is broadcast; a larger one is numbered and shuffle-joined.
    """
    axis_rows = collect_if_small(axis_df, max_broadcast_rows)
    if axis_rows is None:
        numbered_df = with_row_number(
            axis_df, [quoted(name) for name in axis_df.columns], "_entry"
        )
        axis_size = numbered_df.count()
    else:
        schema = StructType([*axis_df.schema, StructField("_entry", LongType())])
        numbered_rows = [(*row, i) for i, row in enumerate(axis_rows, 1)]
        numbered_df = F.broadcast(
            create_local_dataframe(df.sparkSession, numbered_rows, schema)
        )
        axis_size = len(numbered_rows)
    exploded_df = df.withColumn(
        "_entry", F.expr(f"explode(sequence(1L, {max(axis_size, 1)}L))")
    )
    return exploded_df.join(numbered_df, "_entry").drop("_entry")


def with_normalised_keys(
    df: DataFrame,
    keys: Mapping[str, str | Sequence[str]],
    normalisers: Mapping[str, Normaliser] | None = None,
) -> DataFrame:
    """Add normalised join keys so that differently formatted values match.

    ``keys`` maps each new column to one or more candidate columns; the first that exists and is
    not null supplies the value. Column names determine whether it is parsed as a date, an ID or
    text. ``normalisers`` provides overrides, looked up by key name or candidate name.
    """
    overrides = normalisers or {}
    normalised_keys = {}
    for key, source_columns in keys.items():
        candidates = (
            [source_columns]
            if isinstance(source_columns, str)
            else list(source_columns)
        )
        fields = [df.schema[name] for name in candidates if name in df.columns]
        if not fields:
            raise MissingColumnsError(f"the source of {key}", candidates)
        names = [*candidates, key]
        override = next((overrides[name] for name in names if name in overrides), None)
        value = F.lit(None)
        for field in reversed(fields):
            column = F.col(quoted(field.name))
            normalised = (
                override(column)
                if override
                else _normalise_by_column_name(column, field.dataType, names)
            )
            value = F.when(F.isnotnull(column), normalised).otherwise(value)
        normalised_keys[key] = value
    return with_computed_columns(df, **normalised_keys)


def _normalise_by_column_name(
    column: Column, data_type: DataType, names: Sequence[str]
) -> Column:
    tokens = set(re.split(r"[\W_]+", " ".join(names).lower()))
    if tokens & DATE_KEYWORDS:
        return (
            epoch_to_date(column)
            if isinstance(data_type, NumericType)
            else any_day(column.cast("string"))
        )
    normalise = clean_id if tokens & ID_KEYWORDS else clean_text
    return normalise(column.cast("string"))

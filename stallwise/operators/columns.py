"""Helpers for validating and transforming DataFrame columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from stallwise.errors import MissingColumnsError
from stallwise.functions import ColumnOrName
from stallwise.functions.numbers import finite_or, leading_number, null_to_zero

# Each step generates one Java method, and the JVM does not JIT-compile methods over 8000 bytes.
_COLUMNS_PER_STEP = 4


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in present]
    if missing:
        raise MissingColumnsError(source, missing)
    return df


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map names to unique column names, adding ``_2``, ``_3``, etc. on case-insensitive collisions."""
    used = {name.lower() for name in reserved}
    columns = {}
    for name in dict.fromkeys(names):
        candidates = (name if n == 1 else f"{name}_{n}" for n in count(1))
        columns[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used
        )
        used.add(columns[name].lower())
    return columns


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def with_computed_columns(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a projection's expressions into the filter, so
    ``parse(cell) BETWEEN a AND b`` parses a value up to four times. Spark does not push filters
    on a generator's output below it, and a single-row generator has negligible overhead. Filters
    on other columns are still pushed down to the scan.
    """
    temp_names = {
        name: f"_computed_{i}" for i, name in enumerate(df.columns) if name in columns
    }
    aliased_columns = [
        column.alias(temp_names.get(name, name)) for name, column in columns.items()
    ]
    for start in range(0, len(aliased_columns), _COLUMNS_PER_STEP):
        step_struct = F.struct(*aliased_columns[start : start + _COLUMNS_PER_STEP])
        df = df.select("*", F.inline(F.array(step_struct)))
    if not temp_names:
        return df
    return df.drop(*temp_names).withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def explode_with_position(
    df: DataFrame, array_col: ColumnOrName, position_col: str, item_col: str
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    Uses ``posexplode_outer`` because Spark adds a size check to ``posexplode`` that
    evaluates ``array_col`` a second time.
    """
    exploded_df = df.select(
        "*", F.posexplode_outer(array_col).alias(position_col, item_col)
    )
    return exploded_df.filter(F.isnotnull(position_col)).withColumn(
        position_col, F.expr(f"{position_col} + 1")
    )


def try_cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns if they exist. Values that cannot be cast become null."""
    present = [name for name in df.columns if name in types]
    return df.withColumns(
        {name: F.col(quoted(name)).try_cast(types[name]) for name in present}
    )


def fill_missing_with_zero(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Ensure the given numeric columns exist, and replace null and NaN with 0."""
    missing_columns = {
        name: F.lit(0).cast(data_type)
        for name, data_type in types.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns).fillna(0, [quoted(name) for name in types])


def row_sum(names: Sequence[str]) -> Column:
    """Return the row-wise sum of the given columns, treating null as 0."""
    return reduce(operator.add, [null_to_zero(quoted(name)) for name in names])


def running_totals(terms: Mapping[str, Column]) -> dict[str, Column]:
    """Return the cumulative sums of the terms: 3, 0, 2, 5 gives 3, 3, 5, 10."""
    return dict(zip(terms, accumulate(terms.values()), strict=True))


def select_visible_columns(
    df: DataFrame, hidden: Iterable[str] = (), search: str = ""
) -> DataFrame:
    """Select the non-hidden columns whose names contain ``search`` (case-insensitive)."""
    hidden_names = set(hidden)
    visible_names = [
        name
        for name in df.columns
        if name not in hidden_names and search.lower() in name.lower()
    ]
    return df.select(*map(quoted, visible_names))


def flatten_value(field: StructField) -> Column:
    """Convert a column to a scalar value.

    Arrays are comma-joined; maps, structs and variants become JSON; NaN and infinities become null.
    """
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, ArrayType):
        return F.array_join(column.cast("array<string>"), ", ")
    if isinstance(field.dataType, MapType | StructType | VariantType):
        return F.to_json(column)
    if isinstance(field.dataType, DoubleType | FloatType):
        return finite_or(column, None)
    return column


def flatten_values(df: DataFrame) -> DataFrame:
    """Apply :func:`flatten_value` to every column."""
    return df.select(*[flatten_value(field).alias(field.name) for field in df.schema])


def text_value(field: StructField) -> Column:
    """Convert a column of any type to a string, preserving nulls."""
    value = flatten_value(field)
    return value if isinstance(field.dataType, StringType) else value.cast("string")


def to_numeric_value(field: StructField) -> Column:
    """Convert any column to a number, using the leading number of strings and 0 for null."""
    if isinstance(field.dataType, NumericType):
        return null_to_zero(flatten_value(field).cast("double"))
    return leading_number(text_value(field))

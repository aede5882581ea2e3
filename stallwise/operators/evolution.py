"""Additive schema evolution: add columns to a table as they appear in its input.

Every write includes all previously added columns, so the latest write always has the full schema.
Older files are never rewritten: Parquet reads their missing columns as null.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.functions.text import is_filled
from stallwise.operators.columns import (
    deduplicate_column_names,
    quoted,
    with_computed_columns,
)

# Prevents one bad file from permanently bloating the schema. Callers also store each full row, so
# values in columns beyond this limit are not lost.
MOST_ADDED_COLUMNS = 1_000

# Names reserved for a stored table's partition directories.
_PARTITION_COLUMNS = ("commit", "stored_period")
_SOURCE_NAME_METADATA_KEY = "added_for"

log = logging.getLogger(__name__)


def get_added_columns(schema: StructType) -> dict[str, str]:
    """Map the source name of each added column to its name in the table."""
    return {
        field.metadata[_SOURCE_NAME_METADATA_KEY]: field.name
        for field in schema
        if _is_added_column(field.metadata)
    }


def drop_added_columns(df: DataFrame) -> DataFrame:
    """Keep only declared columns, so names from source files cannot collide with a job's own."""
    declared_columns = [
        field.name for field in df.schema if not _is_added_column(field.metadata)
    ]
    return (
        df
        if len(declared_columns) == len(df.schema)
        else df.select(*map(quoted, declared_columns))
    )


def collect_column_names(df: DataFrame, names: Column) -> list[str]:
    """Collect distinct non-blank names from an array column, ordered by earliest position."""
    name_arrays_df = with_computed_columns(df, names=names).select("names").distinct()
    exploded_df = name_arrays_df.select(
        F.posexplode("names").alias("place", "name")
    ).filter(is_filled("name"))
    ordered_df = (
        exploded_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )
    return [row.name for row in ordered_df.limit(2 * MOST_ADDED_COLUMNS).collect()]


def build_evolved_columns(
    stored_schema: StructType,
    source_names: Iterable[str],
    fixed_columns: Iterable[str],
    get_value: Callable[[str], Column],
) -> list[Column]:
    """Build the next write's added columns: those in ``stored_schema``, then new ``source_names``.

    ``get_value`` returns a row's string value for a source name. Spark column names are
    case-insensitive, so a name that collides with ``fixed_columns`` or an earlier column,
    ignoring case, gets a numeric suffix: ``sku_2``.
    """
    column_mapping = get_added_columns(stored_schema)
    new_names = [name for name in source_names if name not in column_mapping]
    remaining_slots = MOST_ADDED_COLUMNS - len(column_mapping)
    if new_names[remaining_slots:]:
        log.warning(
            "the table is too wide to give %r and later names a column",
            new_names[remaining_slots],
        )
    column_mapping |= deduplicate_column_names(
        new_names[:remaining_slots],
        [*fixed_columns, *column_mapping.values(), *_PARTITION_COLUMNS],
    )
    return [
        get_value(name).alias(alias, metadata={_SOURCE_NAME_METADATA_KEY: name})
        for name, alias in column_mapping.items()
    ]


def _is_added_column(metadata: dict | None) -> bool:
    return _SOURCE_NAME_METADATA_KEY in (metadata or ())

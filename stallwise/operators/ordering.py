"""Global row numbering and pagination."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.functions import ColumnOrName
from stallwise.workspace import checkpoint

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID above.
_PARTITION_SHIFT = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Sort the rows and add a 1-based row number without moving them to a single partition.

    The range-partitioned sort is checkpointed to keep row positions stable. Each row number is
    the row's position within its partition plus the sizes of all preceding partitions. Only the
    partition sizes are collected to the driver. The result preserves the sort order.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright({output_column}, {_PARTITION_SHIFT}) AS int)"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    offset_sql = "array({})[{}]".format(
        ", ".join(f"{n}L" for n in offsets), partition_id_sql
    )
    return sorted_df.withColumn(
        output_column,
        F.expr(f"{offset_sql} + ({output_column} & {2**_PARTITION_SHIFT - 1})"),
    )


def paginate(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    skip: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Return one page of sorted rows, or all rows after ``skip`` if there is no ``limit``."""
    if skip < 0 or (limit is not None and limit < 0):
        raise InputError("skip and limit cannot be negative")
    if limit is not None:
        return df.orderBy(*order_by).offset(skip).limit(limit)
    if skip == 0:
        return df.orderBy(*order_by)
    return (
        with_row_number(df, order_by, "_position")
        .filter(f"_position > {skip}")
        .drop("_position")
    )

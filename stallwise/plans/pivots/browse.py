"""Query a source by name. Only sources exposed by ``SellerData`` are allowed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from stallwise.operators.columns import (
    flatten_values,
    named,
    to_numeric_value,
    quoted,
    require_columns,
    text_value,
    with_computed_columns,
)
from stallwise.operators.filters import build_document_filter
from stallwise.operators.formulas import Formula, with_formulas
from stallwise.operators.ordering import paginate
from stallwise.operators.pivot import pivot
from stallwise.operators.pivot_spec import Metric, PivotSpec
from stallwise.operators.small import create_local_dataframe
from stallwise.sources.tables import SellerData

PAGE_SIZE = 5000
PREVIEW_ROWS = 50


def find_documents(
    data: SellerData,
    source: str,
    filters: Mapping[str, Any] | str,
    order_by: Sequence[str],
    projection: Sequence[str] = (),
    skip: int = 0,
    limit: int | None = PAGE_SIZE,
) -> DataFrame:
    """Return one page of flattened rows that match a document filter.

    ``projection`` defaults to all columns, and a ``limit`` of ``None`` returns all matches.
    """
    df = require_columns(data[source], [*order_by, *projection], source)
    page = paginate(
        df.filter(build_document_filter(filters, df.schema)),
        list(map(quoted, order_by)),
        skip,
        limit,
    )
    return flatten_values(page.select(*map(quoted, projection or df.columns)))


def preview_source(
    data: SellerData, source: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows from a source, with nested values flattened."""
    return flatten_values(data[source].limit(limit))


def get_field_types(data: SellerData, source: str) -> dict[str, str]:
    """Map each source field to its type in a pivot layout: number, boolean or string."""

    def get_type_name(data_type: DataType) -> str:
        if isinstance(data_type, NumericType):
            return "number"
        return "boolean" if isinstance(data_type, BooleanType) else "string"

    return {field.name: get_type_name(field.dataType) for field in data[source].schema}


def describe_source(data: SellerData, source: str, max_examples: int = 3) -> DataFrame:
    """Return each field's type, non-null count, approximate distinct count and example values.

    The counts cover all rows. The examples come from :func:`preview_source`.
    """
    field_types = get_field_types(data, source)

    def unpivot_fields(df: DataFrame) -> DataFrame:
        string_df = df.select(
            *[text_value(field).alias(field.name) for field in df.schema]
        )
        return string_df.unpivot(
            [], list(map(quoted, field_types)), "field_name", "cell"
        )

    count_exprs = named(
        filled_cells=F.count("cell"), distinct_cells=F.approx_count_distinct("cell")
    )
    examples_expr = F.slice(F.sort_array(F.collect_set("cell")), 1, max_examples).alias(
        "examples"
    )
    return (
        create_local_dataframe(
            data.spark, field_types.items(), "field_name string, field_type string"
        )
        .join(
            unpivot_fields(data[source]).groupBy("field_name").agg(*count_exprs),
            "field_name",
            "left",
        )
        .join(
            unpivot_fields(preview_source(data, source))
            .groupBy("field_name")
            .agg(examples_expr),
            "field_name",
            "left",
        )
        .fillna(0)
    )


def rollup_with_formulas(
    df: DataFrame,
    group_by: Sequence[str],
    row_formulas: Mapping[str, str],
    aggregate_formulas: Mapping[str, str],
) -> DataFrame:
    """Evaluate row formulas, roll up their sums by ``group_by``, then evaluate aggregate formulas.

    ``aggregate_formulas`` operate on the sums of source fields and of ``row_formulas`` results.
    """
    pre_agg, post_agg = (
        [Formula(*entry) for entry in formulas.items()]
        for formulas in (row_formulas, aggregate_formulas)
    )
    metrics = [
        Metric(name, name=name) for name in {**row_formulas, **aggregate_formulas}
    ]
    spec = PivotSpec(rows=group_by, metrics=metrics, subtotals=True, formulas=post_agg)
    return pivot(with_formulas(df, pre_agg), spec)


def run_pivot(
    data: SellerData, source: str, spec: PivotSpec | Mapping[str, Any] | str
) -> DataFrame:
    """Pivot all rows of a source using a ``PivotSpec`` or its JSON representation."""
    return pivot(
        data[source], spec if isinstance(spec, PivotSpec) else PivotSpec.from_json(spec)
    )


def compute_value_ranges(
    df: DataFrame, fields: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the min, max and nonzero count of each field's numeric prefixes, for filter bounds."""
    keys = list(map(quoted, group_by))
    require_columns(df, [*group_by, *fields], "the source")
    numeric_df = with_computed_columns(
        df, **{name: to_numeric_value(df.schema[name]) for name in fields}
    )
    return (
        numeric_df.unpivot(keys, list(map(quoted, fields)), "measure_name", "value")
        .groupBy(*keys, "measure_name")
        .agg(
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("count_if(value <> 0) AS nonzero_docs"),
        )
    )

"""Pivot tables in long format: one row per pivot row and column key.

The source is aggregated once, at the leaf level. Subtotals and the grand total are rolled up from
the leaf counts, sums, minimums and maximums, so an average is never an average of averages.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.numbers import money_sum, null_to_zero, ratio_or_zero
from stallwise.functions.text import null_to_empty
from stallwise.operators.columns import (
    flatten_values,
    named,
    quoted,
    require_columns,
    text_value,
    select_visible_columns,
    with_computed_columns,
)
from stallwise.operators.filters import build_document_filter
from stallwise.operators.formulas import Calculation, with_results
from stallwise.operators.joins import cross_join_axis
from stallwise.operators.pivot_spec import Metric, PivotSpec
from stallwise.workspace import checkpoint

# Partial results that can be merged by applying the same aggregate again.
_PARTIAL_AGGREGATES = {"sum": money_sum, "min": F.min, "max": F.max}


def select_source_rows(source: DataFrame, spec: PivotSpec) -> DataFrame:
    """Return the rows that match the spec's filters, with its calculated fields added."""
    calculation = Calculation(source)
    resolver = _FieldResolver(calculation, spec)
    calculation.rows = resolver.kept_rows()
    return with_results(calculation, resolver.results)


def build_raw_view(source: DataFrame, spec: PivotSpec, search: str = "") -> DataFrame:
    """Return the filtered, unaggregated rows with values flattened and hidden fields dropped."""
    return flatten_values(
        select_visible_columns(select_source_rows(source, spec), spec.hidden, search)
    )


def with_default_metric(spec: PivotSpec, source: DataFrame) -> PivotSpec:
    """Return the spec, adding a row count metric if it has no metrics."""
    return (
        spec
        if spec.metrics
        else replace(spec, metrics=[Metric(source.columns[0], "count")])
    )


def compute_pivot_cells(
    source: DataFrame, spec: PivotSpec, dense: bool = True
) -> DataFrame:
    """Compute the pivot cells: ``depth`` plus the spec's row, col and metric columns.

    Null and rolled-up labels become empty strings. A ``dense`` pivot has a cell for every pivot
    row and column key, using :func:`build_empty_cell_metrics` values for cells with no source rows.
    """
    resolver = _FieldResolver(Calculation(source), spec)
    input_columns = resolver.labels() | resolver.values()
    input_df = with_computed_columns(resolver.kept_rows(), **input_columns)
    partials = [
        _PARTIAL_AGGREGATES[agg](_get_value_columns(spec)[name]).alias(column)
        for (name, agg), column in _get_partial_columns(spec).items()
    ]
    leaf_df = input_df.groupBy(*resolver.labels()).agg(
        F.expr("count(*) AS row_count"), *partials
    )
    cells_df = _roll_up(leaf_df.filter("row_count > 0"), spec)
    if spec.cols and dense:
        cells_df = _with_empty_cells(checkpoint(cells_df), spec)
    return _with_metrics(cells_df, spec)


class PivotBatch:
    """Computes multiple pivots of the same source with a single scan and aggregation."""

    def __init__(self, source: DataFrame):
        self._calculation = Calculation(source)
        self._specs: list[PivotSpec] = []
        self._entries: list[Column] = []

    def add(self, spec: PivotSpec) -> None:
        """Add a spec to the batch. An invalid spec raises and leaves the batch unchanged."""
        resolver = _FieldResolver(self._calculation, spec)
        entry = named(
            pivot=F.lit(len(self._specs)),
            labels=F.array(*resolver.labels().values()).cast("array<string>"),
            values=F.array(*resolver.values().values()).cast("array<double>"),
        )
        self._entries.append(F.when(resolver.is_kept(), F.struct(*entry)))
        self._specs.append(spec)

    def cells(self) -> list[DataFrame]:
        """Return the :func:`compute_pivot_cells` result for each spec, in insertion order."""
        if not self._specs:
            return []
        value_indices = range(
            max(len(_get_value_columns(spec)) for spec in self._specs)
        )
        partials = [
            agg_func(F.get("values", index)).alias(f"{agg}_value_{index}")
            for index in value_indices
            for agg, agg_func in _PARTIAL_AGGREGATES.items()
        ]
        entries_df = self._calculation.rows.select(F.inline(F.array(*self._entries)))
        grouped = entries_df.filter("pivot IS NOT NULL").groupBy("pivot", "labels")
        leaf_df = checkpoint(grouped.agg(F.expr("count(*) AS row_count"), *partials))
        return [
            self._cells_of(leaf_df.filter(f"pivot = {n}"), s)
            for n, s in enumerate(self._specs)
        ]

    @staticmethod
    def _cells_of(leaf_df: DataFrame, spec: PivotSpec) -> DataFrame:
        labels = enumerate([*spec.row_columns, *spec.col_columns])
        partials = [
            f"{agg}_{_get_value_columns(spec)[name]} AS {column}"
            for (name, agg), column in _get_partial_columns(spec).items()
        ]
        projected_df = leaf_df.selectExpr(
            *[f"labels[{n}] AS {c}" for n, c in labels], "row_count", *partials
        )
        cells_df = _roll_up(projected_df, spec)
        return _with_metrics(
            _with_empty_cells(cells_df, spec) if spec.cols else cells_df, spec
        )


def build_empty_cell_metrics(spec: PivotSpec) -> list[Column]:
    """Build each metric's value for a cell with no source rows: 0, or its formula over zero sums."""
    zero = F.lit(0.0)
    sums = dict.fromkeys(_get_partial_columns(spec), zero)
    return [
        _build_metric_column(metric, spec, sums, F.lit(0)) for metric in spec.metrics
    ]


def with_empty_total(levels_df: DataFrame) -> DataFrame:
    """Append a row of nulls at ``depth`` 0 so that grouping yields a total even on empty input."""
    total_df = levels_df.sparkSession.sql("SELECT 0 AS depth")
    return levels_df.unionByName(total_df, allowMissingColumns=True)


def with_column_labels(source: DataFrame, spec: PivotSpec) -> DataFrame:
    """Return the filtered source rows with their pivot column labels in a ``_labels`` array."""
    resolver = _FieldResolver(Calculation(source), replace(spec, metrics=()))
    labels = F.array(*[resolver.labels()[column] for column in spec.col_columns])
    return resolver.kept_rows().select(
        labels.alias("_labels"), *map(quoted, source.columns)
    )


def with_field_names(cells_df: DataFrame, spec: PivotSpec) -> DataFrame:
    """Rename the positional pivot columns to their field names and metric labels."""
    positional_names = [*spec.row_columns, *spec.col_columns, *spec.metric_columns]
    display_names = [*spec.rows, *spec.cols, *(metric.label for metric in spec.metrics)]
    renames = dict(zip(positional_names, display_names, strict=True))
    return cells_df.toDF(*[renames.get(column, column) for column in cells_df.columns])


def pivot(source: DataFrame, spec: PivotSpec) -> DataFrame:
    """Return the pivot with columns named after its fields, or the raw view for a ``raw`` spec."""
    if spec.raw:
        return build_raw_view(source, spec)
    spec = with_default_metric(spec, source)
    return with_field_names(compute_pivot_cells(source, spec), spec)


class _FieldResolver:
    """Resolves a spec's fields in a calculation. Formulas shadow source fields of the same name."""

    def __init__(self, calculation: Calculation, spec: PivotSpec):
        require_columns(calculation.source, spec.source_fields(), "the pivot's source")
        self._calculation, self._spec = calculation, spec
        self._matches = build_document_filter(spec.filters, calculation.source.schema)
        self.results = calculation.results(spec.formulas, spec.fallback)
        numeric_fields = [
            name
            for name in (*spec.ranges, *_get_value_columns(spec))
            if name not in self.results
        ]
        calculated = {
            name: null_to_zero(result) for name, result in self.results.items()
        }
        self._numbers = calculation.numbers(numeric_fields) | calculated

    def is_kept(self) -> Column:
        condition = self._matches
        for name, text in self._spec.contains.items():
            condition &= F.lower(self._text(name)).contains(text.lower())
        for name, (low, high) in self._spec.ranges.items():
            bounds = (
                float("-inf") if low is None else low,
                float("inf") if high is None else high,
            )
            condition &= self._numbers[name].between(*bounds)
        return condition

    def kept_rows(self) -> DataFrame:
        return self._calculation.rows.filter(self.is_kept())

    def labels(self) -> dict[str, Column]:
        spec = self._spec
        label_fields = zip(
            [*spec.row_columns, *spec.col_columns],
            [*spec.rows, *spec.cols],
            strict=True,
        )
        return {column: self._text(name) for column, name in label_fields}

    def values(self) -> dict[str, Column]:
        return {
            column: self._numbers[name]
            for name, column in _get_value_columns(self._spec).items()
        }

    def _text(self, name: str) -> Column:
        if name in self.results:
            return null_to_empty(self.results[name].cast("string"))
        return null_to_empty(text_value(self._calculation.source.schema[name]))


def _roll_up(leaf_df: DataFrame, spec: PivotSpec) -> DataFrame:
    label_exprs = [
        f"IF(depth > {n}, {label}, '') AS {label}"
        for n, label in enumerate(spec.row_columns)
    ]
    levels_df = leaf_df.withColumn("depth", F.explode(F.lit(spec.depths)))
    if spec.total_if_empty and not spec.cols:
        levels_df = with_empty_total(levels_df)
    return levels_df.groupBy("depth", *map(F.expr, label_exprs), *spec.col_columns).agg(
        F.expr("sum(row_count) AS row_count"),
        *[
            _PARTIAL_AGGREGATES[agg](column).alias(column)
            for (_, agg), column in _get_partial_columns(spec).items()
        ],
    )


def _with_metrics(cells_df: DataFrame, spec: PivotSpec) -> DataFrame:
    partials = {
        key: F.col(column) for key, column in _get_partial_columns(spec).items()
    }
    values = [
        _build_metric_column(metric, spec, partials, F.col("row_count"))
        for metric in spec.metrics
    ]
    metrics = dict(zip(spec.metric_columns, values, strict=True))
    return cells_df.select(
        "depth", *spec.row_columns, *spec.col_columns, *named(**metrics)
    )


def _get_value_columns(spec: PivotSpec) -> dict[str, str]:
    """Map each numeric input field required by the metrics to a column name."""
    fields = dict.fromkeys(name for name, _ in _get_partial_columns(spec))
    return {name: f"value_{n}" for n, name in enumerate(fields)}


def _get_partial_columns(spec: PivotSpec) -> dict[tuple[str, str], str]:
    """Map each (field, partial aggregate) pair required by the metrics to a column name."""
    formulas = {formula.name: formula for formula in spec.formulas}
    required = []
    for metric in spec.metrics:
        if metric.field in formulas:
            required += [(name, "sum") for name in formulas[metric.field].fields]
        elif metric.agg != "count":
            required.append(
                (metric.field, "sum" if metric.agg == "avg" else metric.agg)
            )
    return {key: f"partial_{n}" for n, key in enumerate(dict.fromkeys(required))}


def _build_metric_column(
    metric: Metric,
    spec: PivotSpec,
    partials: Mapping[tuple[str, str], Column],
    row_count: Column,
) -> Column:
    formula = {formula.name: formula for formula in spec.formulas}.get(metric.field)
    if formula:
        sums = {name: null_to_zero(partials[name, "sum"]) for name in formula.fields}
        return formula.column(sums, spec.fallback)
    if metric.agg == "count":
        return null_to_zero(row_count)
    if metric.agg == "avg":
        return ratio_or_zero(partials[metric.field, "sum"], row_count)
    return null_to_zero(partials[metric.field, metric.agg])


def _with_empty_cells(cells_df: DataFrame, spec: PivotSpec) -> DataFrame:
    row_keys = ["depth", *spec.row_columns]
    grid_df = cross_join_axis(
        cells_df.select(*row_keys).distinct(),
        cells_df.select(*spec.col_columns).distinct(),
    )
    return grid_df.join(cells_df, [*row_keys, *spec.col_columns], "left")

"""Pivot table presentation: sorting, wide layout, number formatting and multi-level headers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.functions.numbers import money_sum, round_half_away
from stallwise.functions.text import replace_literal
from stallwise.operators.columns import quoted
from stallwise.operators.joins import salted_join
from stallwise.operators.ordering import with_row_number
from stallwise.operators.pivot import (
    with_column_labels,
    build_empty_cell_metrics,
    compute_pivot_cells,
    with_default_metric,
)
from stallwise.operators.pivot_spec import PivotSpec
from stallwise.operators.small import create_local_dataframe, collect_settings_rows
from stallwise.workspace import checkpoint

POSITION_COLUMN = "row_position"

# Display labels for the grand total and subtotal rows.
TOTAL_LABEL = "汇总"
SUBTOTAL_SUFFIX = " 小计"

# Collations for row labels. Any other Spark collation, such as "ru" or "zh", also works.
BINARY_COLLATION = "UTF8_BINARY"
UNICODE_COLLATION = "UNICODE"

# Spreadsheet column limit. Wider pivots are only available in long format.
MAX_COLUMNS = 16_384


def build_label_sort_keys(
    spec: PivotSpec, collation: str = UNICODE_COLLATION
) -> list[Column]:
    """Build keys to sort by label at each level, with subtotals after their group and the total last."""
    sort_keys = []
    for level, label in enumerate(spec.row_columns):
        sort_keys += [
            F.expr(f"depth <= {level}"),
            F.collate(label, collation),
            F.col(label),
        ]
    return sort_keys or [F.col("depth")]


def rank_by_metric(
    cells_df: DataFrame,
    spec: PivotSpec,
    metric: str,
    descending: bool = True,
    decimals: int = 2,
) -> DataFrame:
    """Rank the rows by the ``metric`` column while keeping top-level groups together.

    Groups are ordered by the sum of their leaf rows. Within a group, leaf rows are ordered by
    value and followed by subtotals; the grand total is last. Values are rounded to ``decimals``
    for both comparison and output, and ties are broken by label.
    """
    if not spec.rows:
        raise InputError("a pivot without row fields cannot be ranked")
    cells_df = checkpoint(cells_df)
    group_key = spec.row_columns[0]
    direction = F.desc if descending else F.asc
    group_totals_df = (
        cells_df.filter(f"depth = {len(spec.rows)}")
        .groupBy(group_key)
        .agg(round_half_away(money_sum(metric), decimals).alias("group_value"))
    )
    joined_df = salted_join(cells_df, group_totals_df, group_key, spec.row_columns)
    rounded_df = joined_df.withColumn(metric, round_half_away(metric, decimals))
    sort_keys = [
        F.expr("depth = 0"),
        direction("group_value"),
        group_key,
        F.desc("depth"),
    ]
    sort_keys += [direction(metric), *spec.row_columns[1:]]
    return with_row_number(rounded_df, sort_keys, POSITION_COLUMN).drop("group_value")


@dataclass(frozen=True)
class WidePivot:
    """A pivot with one column per column key and metric, and rows numbered in display order.

    ``rows`` holds the position, ``depth``, the spec's row columns and the ``value_columns``.
    """

    rows: DataFrame
    spec: PivotSpec
    column_keys: Sequence[tuple[str, ...]]

    @property
    def headings(self) -> list[tuple[str, ...]]:
        """The heading of each value column: its column labels followed by its metric label."""
        return [
            (*key, metric.label)
            for key in self.column_keys
            for metric in self.spec.metrics
        ]

    @property
    def value_columns(self) -> list[str]:
        """Names of the columns in ``rows`` that correspond to ``headings``."""
        return [f"cell_{n}" for n in range(len(self.headings))]

    def header_lines(self) -> list[list[str]]:
        """Return the multi-level header: one line per column field, then one of metric labels."""
        padding = [""] * len(self.spec.rows)
        levels = range(len(self.spec.cols) + 1)
        return [
            padding + [heading[level] for heading in self.headings] for level in levels
        ]

    def table(self) -> DataFrame:
        """Return the pivot with display names and multi-level ``header`` metadata on value columns."""
        labels = zip(self.spec.row_columns, self.spec.rows, strict=True)
        values = zip(self.value_columns, self.headings, strict=True)
        return self.rows.select(
            POSITION_COLUMN,
            "depth",
            *[F.col(column).alias(name) for column, name in labels],
            *[
                F.col(c).alias(" / ".join(h), metadata={"header": list(h)})
                for c, h in values
            ],
        )

    def csv_lines(self) -> DataFrame:
        """Render the header and formatted rows as ``line_no`` and ``csv_line``, quoting every cell."""
        header = [
            (line_no, ",".join('"' + cell.replace('"', '""') + '"' for cell in line))
            for line_no, line in enumerate(self.header_lines(), 1)
        ]
        formats = [
            metric.shown_as for _ in self.column_keys for metric in self.spec.metrics
        ]
        cells = [self._caption(level) for level in range(len(self.spec.rows))]
        cells += [
            f.text(F.col(c)) for f, c in zip(formats, self.value_columns, strict=True)
        ]
        joined = F.concat_ws(
            '","', *[replace_literal(cell, '"', '""') for cell in cells]
        )
        body_df = self.rows.select(
            F.col(POSITION_COLUMN) + len(header), F.format_string('"%s"', joined)
        )
        header_df = create_local_dataframe(
            self.rows.sparkSession, header, "line_no bigint, csv_line string"
        )
        return header_df.union(body_df)

    def _caption(self, level: int) -> Column:
        label = F.col(self.spec.row_columns[level])
        is_subtotal = F.expr(f"depth = {level + 1} AND depth < {len(self.spec.rows)}")
        return (
            F.when(F.expr(f"depth = 0 AND {level} = 0"), TOTAL_LABEL)
            .when(is_subtotal, F.concat(label, F.lit(SUBTOTAL_SUFFIX)))
            .otherwise(label)
        )


def build_wide_pivot(
    source: DataFrame,
    spec: PivotSpec,
    collation: str = UNICODE_COLLATION,
    first_seen_by: str | None = None,
    rank_by: Sequence[str] | None = None,
    descending: bool = True,
) -> WidePivot:
    """Build a pivot in wide format.

    Column keys are sorted by code point, or by their minimum ``first_seen_by`` value. Rows are
    sorted by label, or ranked by the column whose heading is ``rank_by``.
    """
    spec = with_default_metric(spec, source)
    column_keys = (
        _collect_column_keys(source, spec, first_seen_by) if spec.cols else [()]
    )
    wide = WidePivot(
        _pivot_to_wide(
            compute_pivot_cells(source, spec, dense=False), spec, column_keys
        ),
        spec,
        column_keys,
    )
    if rank_by is None:
        return WidePivot(
            with_row_number(
                wide.rows, build_label_sort_keys(spec, collation), POSITION_COLUMN
            ),
            spec,
            column_keys,
        )
    if tuple(rank_by) not in wide.headings:
        raise InputError(f"the pivot has no column {list(rank_by)}")
    rank_column = wide.value_columns[wide.headings.index(tuple(rank_by))]
    return WidePivot(
        rank_by_metric(wide.rows, spec, rank_column, descending), spec, column_keys
    )


def _collect_column_keys(
    source: DataFrame, spec: PivotSpec, first_seen_by: str | None
) -> list[tuple[str, ...]]:
    first_seen = F.min(quoted(first_seen_by) if first_seen_by else F.lit(0))
    keys_df = with_column_labels(source, spec).groupBy("_labels").agg(first_seen)
    key_rows = collect_settings_rows(
        keys_df, MAX_COLUMNS // len(spec.metrics), "column keys for a wide pivot"
    )
    sorted_rows = sorted(key_rows, key=lambda row: (row[1] is None, row[1], row[0]))
    return [tuple(key) for key, _ in sorted_rows]


def _pivot_to_wide(
    cells_df: DataFrame, spec: PivotSpec, column_keys: list[tuple[str, ...]]
) -> DataFrame:
    row_keys = ["depth", *spec.row_columns]
    if not spec.cols:
        values = [F.col(metric) for metric in spec.metric_columns]
    else:
        # The collected list is bounded: a pivot row has at most one cell per column key, and the
        # number of keys has already been validated.
        entry = F.struct(F.array(*spec.col_columns), F.struct(*spec.metric_columns))
        cells_df = cells_df.groupBy(*row_keys).agg(
            F.map_from_entries(F.collect_list(entry)).alias("line")
        )
        defaults = dict(
            zip(spec.metric_columns, build_empty_cell_metrics(spec), strict=True)
        )
        cell_lookups = [
            F.try_element_at("line", F.lit(list(key))) for key in column_keys
        ]
        values = [
            F.when(F.isnull(cell), defaults[metric]).otherwise(cell[metric])
            for cell in cell_lookups
            for metric in spec.metric_columns
        ]
    return cells_df.select(
        *row_keys, *[value.alias(f"cell_{n}") for n, value in enumerate(values)]
    )

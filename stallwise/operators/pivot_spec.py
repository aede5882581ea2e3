"""Pivot table specifications and parsing of saved JSON layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from stallwise.errors import InputError
from stallwise.functions.formatting import COUNT_FORMAT, NumberFormat
from stallwise.operators.filters import parse_json_settings
from stallwise.operators.formulas import Formula, source_fields

AGGREGATES = ("sum", "avg", "count", "min", "max")


@dataclass(frozen=True)
class Metric:
    """An aggregate over the numeric prefix of a field's values, treating null as 0.

    If the field is a formula, the aggregate is ignored and the formula is evaluated over the
    sums of its input fields. A rate is therefore a ratio of sums at every level.
    """

    field: str
    agg: str = "sum"
    name: str | None = None
    number_format: NumberFormat | None = None

    def __post_init__(self) -> None:
        if self.agg not in AGGREGATES:
            raise InputError(f"unknown aggregate {self.agg!r}; use one of {AGGREGATES}")

    @property
    def label(self) -> str:
        """The metric's display label."""
        return self.name or f"{self.field} {self.agg}"

    @property
    def shown_as(self) -> NumberFormat:
        """The metric's number format. Counts are always formatted as plain integers."""
        return (
            COUNT_FORMAT
            if self.agg == "count"
            else self.number_format or NumberFormat()
        )


@dataclass(frozen=True)
class PivotSpec:
    """The filters, calculations and layout of a pivot table.

    ``filters`` is a document filter on the source. The ``formulas`` are evaluated next, with
    ``fallback`` replacing non-finite results. ``contains`` (case-insensitive substring) and
    ``ranges`` (inclusive, ``None`` for unbounded) then filter on source or calculated fields.
    If no rows match, the pivot is empty, or has a total row of zeros if ``total_if_empty`` is set.
    A ``raw`` spec returns the unaggregated rows without the ``hidden`` fields.
    """

    rows: Sequence[str] = ()
    cols: Sequence[str] = ()
    metrics: Sequence[Metric] = ()
    subtotals: bool = False
    total_if_empty: bool = False
    filters: Mapping[str, Any] | str = field(default_factory=dict)
    formulas: Sequence[Formula] = ()
    fallback: float | None = 0.0
    contains: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )
    raw: bool = False
    hidden: Sequence[str] = ()

    @classmethod
    def from_json(cls, saved_layout: Mapping[str, Any] | str | None) -> PivotSpec:
        """Read a saved layout. Refuses one of another shape or with an invalid formula.

        Its fallback applies only if the layout switches it on.
        """
        spec = parse_json_settings(saved_layout, "the layout")
        fallback_enabled = spec.get("iferrorAllEnabled")
        try:
            layout = spec["layout"]
            formats = spec.get("formats") or {}
            metrics = [
                _parse_saved_metric(entry, formats)
                for entry in layout.get("vals") or ()
            ]
            return cls(
                rows=_names(layout.get("rows")),
                cols=_names(layout.get("cols")),
                metrics=tuple(dict.fromkeys(metrics)),
                subtotals=bool(spec.get("subtotalEnabled")),
                filters=spec.get("filters") or {},
                formulas=tuple(
                    Formula(f["name"], f["expr"]) for f in spec.get("formulas") or ()
                ),
                fallback=(
                    float(spec.get("iferrorFallback") or 0)
                    if fallback_enabled
                    else None
                ),
                raw=spec.get("viewMode") == "raw",
                hidden=_names(spec.get("hiddenFields")),
            )
        except InputError:
            raise
        except (
            KeyError,
            TypeError,
            AttributeError,
            ValueError,
            OverflowError,
        ) as error:
            raise InputError(f"the layout is malformed: {error!r}") from error

    @property
    def row_columns(self) -> list[str]:
        """Names of the columns holding the row labels. They are positional, as fields may repeat."""
        return [f"row_{n}" for n in range(len(self.rows))]

    @property
    def col_columns(self) -> list[str]:
        """Names of the columns holding the column labels."""
        return [f"col_{n}" for n in range(len(self.cols))]

    @property
    def metric_columns(self) -> list[str]:
        """Names of the columns holding the metric values."""
        return [f"metric_{n}" for n in range(len(self.metrics))]

    @property
    def depths(self) -> list[int]:
        """Rollup levels, as the number of row labels in use: all for leaves, 0 for the grand total."""
        return (
            list(range(len(self.rows) + 1))
            if self.subtotals
            else sorted({0, len(self.rows)})
        )

    def source_fields(self) -> list[str]:
        """Return the required source fields, excluding those used only in ``filters``."""
        referenced = [*self.rows, *self.cols, *self.contains, *self.ranges]
        referenced += [metric.field for metric in self.metrics]
        calculated = {formula.name for formula in self.formulas}
        return source_fields(self.formulas) + [
            name for name in referenced if name not in calculated
        ]


def _names(names: Any) -> tuple[str, ...]:
    if isinstance(names, str) or not all(isinstance(name, str) for name in names or ()):
        raise InputError(f"expected a list of field names, not {names!r}")
    return tuple(names or ())


def _parse_saved_metric(entry: Mapping[str, Any], formats: Mapping[str, Any]) -> Metric:
    name, agg = _names([entry["field"], entry.get("agg") or "sum"])
    saved_format = formats.get(f"{name}|{agg}") or formats.get(name)
    if not saved_format:
        return Metric(name, agg)
    currency_position = (
        "suffix" if saved_format.get("currencyPos") == "suffix" else "prefix"
    )
    number_format = NumberFormat(
        decimals=int(saved_format.get("decimals", 2)),
        thousands=bool(saved_format.get("thousand", True)),
        **{currency_position: str(saved_format.get("currency") or "")},
    )
    return Metric(name, agg, number_format=number_format)

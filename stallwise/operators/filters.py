"""Declarative user-defined filters: document filters and exclusion lists."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from stallwise.errors import InputError, MissingColumnsError
from stallwise.functions.json_values import parse_json_strict
from stallwise.functions.numbers import leading_number
from stallwise.functions.text import matches
from stallwise.operators.columns import to_numeric_value, quoted, text_value
from stallwise.operators.conditions import (
    COMPARISON_OPERATORS,
    all_of,
    any_of,
    build_filter_condition,
    null_to_false,
    build_regex_pattern,
)
from stallwise.operators.nested_filters import LIST_OPERATORS, build_path_condition


def parse_json_settings(
    settings: Mapping[str, Any] | str | None, label: str
) -> Mapping[str, Any]:
    """Parse a JSON object string, or return a mapping unchanged."""
    try:
        parsed = json.loads(settings) if isinstance(settings, str) else settings
    except ValueError as error:
        raise InputError(f"{label} is not valid JSON: {error}") from error
    if not isinstance(parsed, Mapping):
        raise InputError(f"{label} must be a JSON object")
    return parsed


def build_document_filter(spec: Mapping[str, Any] | str, schema: StructType) -> Column:
    """Build a non-null condition from a MongoDB-style filter like ``{"views": {"$gte": 100}}``.

    The keys of an object are combined with AND. ``$and``, ``$or`` and ``$nor`` take lists of
    filters. A field takes a value, or any of
    ``$eq $ne $in $nin $gt $gte $lt $lte $exists $not $regex`` (with ``$options``). Range operators
    compare numeric prefixes, even if the bound is a string. For equality, a number is compared
    with the column's numeric prefix and a string with its text; an array matches on any element.

    A dotted key such as ``extra.Bid`` is a path into a nested column, or into a JSON object in a
    string column. Such paths, and ``$all``, ``$size`` and ``$elemMatch``, follow the rules of
    :mod:`~stallwise.operators.nested_filters`. An unknown operator matches nothing. An unknown
    field or an invalid pattern raises an error.
    """

    def build_key_condition(key: str, operand: Any) -> Column:
        if key in schema.names:
            return _build_field_condition(
                schema[key],
                operand if isinstance(operand, Mapping) else {"$eq": operand},
            )
        parent_columns = [name for name in schema.names if key.startswith(f"{name}.")]
        if not parent_columns:
            raise MissingColumnsError("the filtered source", [key])
        name = max(parent_columns, key=len)
        return build_path_condition(
            _to_variant(schema[name]), key[len(name) + 1 :].split("."), operand
        )

    return build_filter_condition(
        parse_json_settings(spec, "the filter"), build_key_condition
    )


def _build_field_condition(field: StructField, field_spec: Mapping[str, Any]) -> Column:
    return all_of(
        _build_operator_condition(field, op, field_spec)
        for op in field_spec
        if op != "$options"
    )


def _build_operator_condition(
    field: StructField, op: str, field_spec: Mapping[str, Any]
) -> Column:
    operand = field_spec[op]
    if op in ("$eq", "$ne") or (op in ("$in", "$nin") and isinstance(operand, list)):
        values = [operand] if op in ("$eq", "$ne") else operand
        has_match = any_of(_equals(field, value) for value in values)
        return has_match if op in ("$eq", "$in") else ~has_match
    if op in COMPARISON_OPERATORS and isinstance(operand, str | int | float):
        bound = leading_number(F.lit(str(operand)))
        return null_to_false(COMPARISON_OPERATORS[op](to_numeric_value(field), bound))
    if op == "$exists":
        return F.isnotnull(quoted(field.name)) == bool(operand)
    if op == "$regex":
        return matches(text_value(field), build_regex_pattern(field_spec))
    if op == "$not" and isinstance(operand, Mapping):
        return ~_build_field_condition(field, operand)
    if op in LIST_OPERATORS:
        return build_path_condition(_to_variant(field), [], {op: operand})
    return F.lit(False)


def _to_variant(field: StructField) -> Column:
    """Convert a column to a variant. Strings that are not a single JSON object become null."""
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.to_variant_object(column)
    if isinstance(field.dataType, StringType):
        return F.when(matches(column, r"\A\s*\{"), parse_json_strict(column))
    return column.cast("variant")


def _equals(field: StructField, value: Any) -> Column:
    column = F.col(quoted(field.name))
    if value is None:
        return F.isnull(column)
    text = value if isinstance(value, str) else json.dumps(value)
    if isinstance(field.dataType, ArrayType):
        return null_to_false(F.array_contains(column.cast("array<string>"), text))
    if isinstance(value, int | float) and not isinstance(value, bool):
        return F.isnotnull(column) & (
            to_numeric_value(field) == leading_number(F.lit(text))
        )
    return F.equal_null(text_value(field), F.lit(text))


@dataclass(frozen=True)
class ExclusionRule:
    """Rule that excludes rows where ``field`` or one of its aliases matches any of ``values``.

    An array column matches if any of its elements does. Null never matches.
    """

    field: str
    values: Sequence[str]
    ignore_case: bool = False
    aliases: Sequence[str] = ()

    def applies(self, schema: StructType) -> Column:
        """Build a condition that is true for excluded rows. The result is never null."""
        fields = [
            schema[name] for name in (self.field, *self.aliases) if name in schema.names
        ]
        if not fields:
            raise MissingColumnsError("the source of the exclusion", [self.field])
        return null_to_false(any_of(map(self._holds_value, fields)))

    def _holds_value(self, field: StructField) -> Column:
        column = F.col(quoted(field.name))
        is_array = isinstance(field.dataType, ArrayType)
        return (
            F.exists(column, self._is_listed) if is_array else self._is_listed(column)
        )

    def _is_listed(self, value: Column) -> Column:
        text, excluded_values = value.cast("string"), [
            str(value) for value in self.values
        ]
        if self.ignore_case:
            text, excluded_values = F.lower(text), [
                value.lower() for value in excluded_values
            ]
        return text.isin(excluded_values)

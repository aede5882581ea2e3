"""Filters on nested fields of schemaless documents, built as expressions over variant columns.

A key such as ``fields.item.text`` is a path. At an array, the path descends into every element,
or, if the segment is numeric, into the element at that zero-based index. A path can therefore
resolve to any number of values, and a condition holds if any of them matches:

- ``$eq $in $gt $gte $lt $lte $regex $type`` test a value and, if it is an array, its elements.
  JSON types are not coerced: ``"100"`` is not a number, and 1 is not true. Matching is
  case-sensitive.
- Equality with null also matches a missing path. ``$exists`` distinguishes the two: it checks
  that a value is present, even if it is null.
- ``$all``, ``$size`` and ``$elemMatch`` require an array that, respectively, contains all the given
  values, has the given length, or has at least one element that meets every condition.
- ``$ne``, ``$nin`` and ``$not`` negate their counterparts, so missing fields match.

An unknown operator, or one with an operand of the wrong type, matches nothing.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions.json_values import json_at, json_list, json_object, json_type
from stallwise.functions.text import extract_or_null
from stallwise.operators.conditions import (
    COMPARISON_OPERATORS,
    LOGICAL_OPERATORS,
    all_of,
    any_of,
    build_filter_condition,
    null_to_false,
    build_regex_pattern,
)

Test = Callable[[Column], Column]

LIST_OPERATORS = ("$all", "$size", "$elemMatch")

# Integers in this range can lose precision as doubles but are exact as decimals.
_LARGE_INTEGER_RANGE = range(2**53, 10**38)


def build_nested_filter(spec: Mapping[str, Any], document: Column) -> Column:
    """Build a non-null condition that tests whether a variant document matches the filter."""
    return build_filter_condition(
        spec,
        lambda key, operand: build_path_condition(document, key.split("."), operand),
    )


def build_path_condition(document: Column, path: Sequence[str], operand: Any) -> Column:
    """Build a condition on the values at a path. An operand without operators implies ``$eq``."""
    operators = operand if _has_field_operators(operand) else {"$eq": operand}
    return _build_values_condition(_resolve_path(document, path), operators)


def _has_field_operators(operand: Any) -> bool:
    keys = operand if isinstance(operand, Mapping) else ()
    return any(key.startswith("$") and key not in LOGICAL_OPERATORS for key in keys)


def _resolve_path(document: Column, path: Sequence[str]) -> Column:
    """Return an array of the values at a path, with a SQL null for each branch that lacks it."""
    # Spark can look up a simple key without unpacking the object, but its path syntax cannot
    # express every key.
    is_simple_path = all(key.isidentifier() for key in path)

    def get_field(value: Column, key: Column) -> Column:
        if is_simple_path:
            return F.try_variant_get(value, F.concat(F.lit("$."), key), "variant")
        return F.try_element_at(json_object(value), key)

    def get_children(value: Column, key: Column) -> Column:
        parents = F.coalesce(json_list(value), F.array(value))
        children = F.transform(parents, lambda parent: get_field(parent, key))
        if is_simple_path:
            return children
        index = extract_or_null(key, r"\A([0-9]{1,9})\z").cast("int")
        element = F.coalesce(F.get(json_list(value), index), get_field(value, key))
        return F.when(index.isNull(), children).otherwise(F.array(element))

    def resolve_segment(values: Column, key: Column) -> Column:
        return F.flatten(F.transform(values, lambda value: get_children(value, key)))

    return (
        F.aggregate(F.lit(list(path)), F.array(document), resolve_segment)
        if path
        else F.array(document)
    )


def _build_values_condition(values: Column, operators: Mapping[str, Any]) -> Column:
    """Apply all operators to ``values``, binding the expression so it is evaluated only once."""
    return F.exists(
        F.array(values),
        lambda bound_values: _combine_operator_conditions(bound_values, operators),
    )


def _combine_operator_conditions(
    values: Column, operators: Mapping[str, Any]
) -> Column:
    return all_of(
        null_to_false(_build_operator_condition(values, op, operators))
        for op in operators
        if op != "$options"
    )


def _build_operator_condition(
    values: Column, op: str, operators: Mapping[str, Any]
) -> Column:
    def any_value_matches(predicate: Test) -> Column:
        return F.exists(
            values,
            lambda value: predicate(value) | F.exists(json_list(value), predicate),
        )

    def any_array_matches(predicate: Test) -> Column:
        return F.exists(
            values,
            lambda value: json_list(value).isNotNull() & predicate(json_list(value)),
        )

    match op, operators[op]:
        case "$eq", target:
            return _build_operator_condition(values, "$in", {"$in": [target]})
        case "$in", list(targets):
            has_match = any_value_matches(lambda value: _is_in(value, targets))
            return has_match | (F.size(values) == 0) if None in targets else has_match
        case "$ne", target:
            return ~_combine_operator_conditions(values, {"$eq": target})
        case "$nin", list(targets):
            return ~_combine_operator_conditions(values, {"$in": targets})
        case "$not", negated if _has_field_operators(negated):
            return ~_combine_operator_conditions(values, negated)
        case "$exists", should_exist:
            return F.exists(values, lambda value: value.isNotNull()) == bool(
                should_exist
            )
        case "$type", str(expected_type):
            return any_value_matches(lambda value: json_type(value) == expected_type)
        case "$regex", _:
            pattern = build_regex_pattern(operators)
            return any_value_matches(
                lambda value: _cast_if_json_type(value, "string", "string").rlike(
                    pattern
                )
            )
        case "$all", list(targets):
            return any_array_matches(
                lambda elements: all_of(_array_contains(elements, x) for x in targets)
            )
        case "$size", int(length) if not isinstance(length, bool):
            return any_array_matches(lambda elements: F.size(elements) == float(length))
        case "$elemMatch", Mapping() as spec:
            return any_array_matches(
                lambda elements: F.exists(elements, lambda x: _element_matches(x, spec))
            )
        case _, str() | int() | float() as bound if op in COMPARISON_OPERATORS:
            return any_value_matches(
                lambda value: _compare_to_bound(value, COMPARISON_OPERATORS[op], bound)
            )
    return F.lit(False)


def _element_matches(element: Column, spec: Mapping[str, Any]) -> Column:
    if _has_field_operators(spec):
        return _combine_operator_conditions(F.array(element), spec)
    return (json_type(element) == "object") & build_nested_filter(spec, element)


def _array_contains(elements: Column, target: Any) -> Column:
    return F.exists(elements, lambda element: _equals(element, target))


def _is_in(value: Column, targets: Sequence[Any]) -> Column:
    """Test membership, using set lookups for strings and for numbers safe to compare as doubles."""
    strings, numbers, other_conditions = [], [], []
    for target in targets:
        if isinstance(target, str):
            strings.append(target)
        elif type(target) in (int, float) and abs(target) < _LARGE_INTEGER_RANGE.start:
            numbers.append(float(target))
        else:
            other_conditions.append(_equals(value, target))
    lookups = (("string", "string", strings), ("number", "double", numbers))
    return any_of(
        [
            *(
                _cast_if_json_type(value, *types).isin(literals)
                for *types, literals in lookups
                if literals
            ),
            *other_conditions,
        ]
    )


def _equals(value: Column, target: Any) -> Column:
    if target is None:
        return value.isNull() | F.is_variant_null(value)
    if isinstance(target, str | int | float):
        return _compare_to_bound(value, operator.eq, target)
    return F.to_json(value) == F.to_json(F.try_parse_json(F.lit(json.dumps(target))))


def _compare_to_bound(value: Column, compare: Callable, bound: str | float) -> Column:
    """Compare ``value`` with ``bound``, returning null if their JSON types differ."""
    if isinstance(bound, str):
        return compare(_cast_if_json_type(value, "string", "string"), bound)
    if isinstance(bound, bool):
        return compare(_cast_if_json_type(value, "boolean", "boolean"), bound)
    approx_result = compare(
        _cast_if_json_type(value, "number", "double"), float(Decimal(bound))
    )
    if isinstance(bound, int) and abs(bound) in _LARGE_INTEGER_RANGE:
        exact_bound = F.lit(str(bound)).cast("decimal(38,0)")
        return F.coalesce(
            compare(_cast_if_json_type(value, "number", "decimal(38,0)"), exact_bound),
            approx_result,
        )
    return approx_result


def _cast_if_json_type(value: Column, expected_type: str, as_type: str) -> Column:
    return F.when(json_type(value) == expected_type, json_at(value, as_type=as_type))

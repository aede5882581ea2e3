"""Condition builders shared by flat-row and nested-document filters."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stallwise.errors import InputError

COMPARISON_OPERATORS = {
    "$gt": operator.gt,
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$lte": operator.le,
}

# Maps regex options to inline flags. Case-insensitive matching is Unicode-aware.
REGEX_FLAGS = {"i": "(?iu)", "m": "(?m)", "s": "(?s)", "x": "(?x)"}


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return _tree_reduce_conditions(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return _tree_reduce_conditions(operator.or_, list(conditions) or [F.lit(False)])


LOGICAL_OPERATORS = {
    "$and": all_of,
    "$or": any_of,
    "$nor": lambda conditions: ~any_of(conditions),
}


def build_filter_condition(
    spec: Mapping[str, Any], build_field_condition: Callable[[str, Any], Column]
) -> Column:
    """Build a condition from a filter spec, calling ``build_field_condition`` for each field.

    The keys of an object are combined with AND. ``$and``, ``$or`` and ``$nor`` take lists of
    filters. Any other key that starts with ``$`` matches nothing.
    """

    def build_clause(key: str, operand: Any) -> Column:
        if key in LOGICAL_OPERATORS and isinstance(operand, list):
            return LOGICAL_OPERATORS[key](
                build_filter_condition(subfilter, build_field_condition)
                for subfilter in operand
            )
        return (
            F.lit(False) if key.startswith("$") else build_field_condition(key, operand)
        )

    if not isinstance(spec, Mapping):
        raise InputError("the filter must be a JSON object")
    return all_of(build_clause(*entry) for entry in spec.items())


def build_regex_pattern(field_spec: Mapping[str, Any]) -> str:
    """Build and validate a pattern from a field's ``$regex`` and ``$options``.

    Spark would only detect an invalid pattern at run time, failing everything that shares the job.
    """
    flags = "".join(
        REGEX_FLAGS.get(option, "") for option in str(field_spec.get("$options", ""))
    )
    pattern = f"{flags}{field_spec['$regex']}"
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        raise InputError(f"invalid pattern {pattern!r}") from error
    return pattern


def _tree_reduce_conditions(
    combine: Callable[[Column, Column], Column], conditions: Sequence[Column]
) -> Column:
    """Combine conditions as a balanced tree; a chain of 1,000 is too deep for Spark to analyse."""
    mid = len(conditions) // 2
    if not mid:
        return conditions[0]
    return combine(
        _tree_reduce_conditions(combine, conditions[:mid]),
        _tree_reduce_conditions(combine, conditions[mid:]),
    )

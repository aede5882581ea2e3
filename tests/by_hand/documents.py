"""Reference implementation of nested filters, evaluated on one parsed document at a time."""

from __future__ import annotations

import operator
import re
from typing import Any

MISSING = object()
COMPARISON_OPERATORS = {
    "$gt": operator.gt,
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$lte": operator.le,
}
JSON_TYPE_NAMES = {
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def matches(document: Any, spec: dict) -> bool:
    def matches_clause(key: str, operand: Any) -> bool:
        if key in ("$and", "$or", "$nor"):
            results = [matches(document, clause) for clause in operand]
            return {
                "$and": all(results),
                "$or": any(results),
                "$nor": not any(results),
            }[key]
        conditions = operand if is_operator_expression(operand) else {"$eq": operand}
        return matches_operators(reach(document, key.split(".")), conditions)

    return all(matches_clause(*entry) for entry in spec.items())


def is_operator_expression(operand: Any) -> bool:
    keys = set(operand) - {"$and", "$or", "$nor"} if isinstance(operand, dict) else ()
    return any(key.startswith("$") for key in keys)


def reach(value: Any, path: list[str]) -> list:
    if not path:
        return [value]
    key, *rest = path
    if isinstance(value, list) and key.isdigit():
        return reach(value[int(key)] if int(key) < len(value) else MISSING, rest)
    parents = value if isinstance(value, list) else [value]
    children = [
        node.get(key, MISSING) if isinstance(node, dict) else MISSING
        for node in parents
    ]
    return [resolved for child in children for resolved in reach(child, rest)]


def kind(value: Any) -> str | None:
    return "null" if value is None else JSON_TYPE_NAMES.get(type(value))


def same(value: Any, target: Any) -> bool:
    if kind(value) != kind(target):
        return False
    if isinstance(target, list):
        return len(value) == len(target) and all(map(same, value, target))
    if isinstance(target, dict):
        return value.keys() == target.keys() and all(
            same(value[k], target[k]) for k in target
        )
    return value == target


def matches_operators(values: list, conditions: dict) -> bool:
    arrays = [value for value in values if isinstance(value, list)]
    candidates = [*values, *(element for array in arrays for element in array)]

    def equals(target: Any) -> bool:
        is_missing = not values or any(value is MISSING for value in values)
        return any(same(value, target) for value in candidates) or (
            target is None and is_missing
        )

    def matches_element(element: Any, spec: dict) -> bool:
        if is_operator_expression(spec):
            return matches_operators([element], spec)
        return isinstance(element, dict) and matches(element, spec)

    handlers = {
        "$eq": equals,
        "$ne": lambda target: not equals(target),
        "$in": lambda targets: any(map(equals, targets)),
        "$nin": lambda targets: not any(map(equals, targets)),
        "$not": lambda negated: not matches_operators(values, negated),
        "$exists": lambda expected: any(value is not MISSING for value in values)
        == expected,
        "$type": lambda name: name in map(kind, candidates),
        "$regex": lambda pattern: any(
            isinstance(v, str) and re.search(pattern, v) for v in candidates
        ),
        "$size": lambda length: length in map(len, arrays),
        "$all": lambda targets: any(
            all(any(same(e, t) for e in v) for t in targets) for v in arrays
        ),
        "$elemMatch": lambda spec: any(
            matches_element(element, spec) for v in arrays for element in v
        ),
    }
    return all(
        (
            any(
                kind(value) == kind(operand)
                and COMPARISON_OPERATORS[name](value, operand)
                for value in candidates
            )
            if name in COMPARISON_OPERATORS
            else handlers[name](operand)
        )
        for name, operand in conditions.items()
    )

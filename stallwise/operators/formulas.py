"""Compile user-defined formulas for calculated fields into Spark expressions.

Formulas come from saved layouts, so they are not passed to Spark as SQL, which would allow
arbitrary function calls. Only numbers, fields, ``+ - * / % **``, parentheses and the following
are allowed:

- ``DIV(a, b[, fallback])``: a / b, or the fallback (default 0) if the result is not finite;
- ``IFERROR(x[, fallback])``: x, or the fallback (default 0) if x is not finite;
- ``NUM(x)``: x unchanged, since fields are already parsed as numbers;
- ``< <= > >= == !=`` (or ``<>``), ``and``, ``or`` and ``not``, which return 1 or 0;
- ``IF(condition, a, b)``: a if the condition is neither 0 nor NaN, otherwise b;
- ``MIN(a, ...)``, ``MAX(a, ...)``, ``ABS(x)`` and ``ROUND(x)``, which rounds halves upwards.

Names with spaces or special characters must be in quotes or backticks. Division by zero returns
infinity or NaN, which a fallback can then replace.
"""

from __future__ import annotations

import ast
import math
import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.functions.numbers import finite_or, null_to_zero
from stallwise.operators.columns import (
    to_numeric_value,
    quoted,
    require_columns,
    with_computed_columns,
)


def _divide(dividend: Column, divisor: Column) -> Column:
    return F.coalesce(F.try_divide(dividend, divisor), dividend * math.inf)


def _is_truthy(value: Column) -> Column:
    return null_to_zero(F.nanvl(value, F.lit(0.0))) != 0


def _as_number(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def _make_nan_safe_comparison(
    compare: Callable[[Column, Column], Column],
) -> Callable[[Column, Column], Column]:
    """Wrap a comparison to return 0 for NaN operands, which Spark orders above all numbers."""
    return lambda a, b: _as_number(
        compare(F.nanvl(a, F.lit(None)), F.nanvl(b, F.lit(None)))
    )


def _greatest(*values: Column) -> Column:
    return F.array_max(F.array(*values))


def _round_half_up(value: Column) -> Column:
    return F.rint(value) + _as_number(value - F.rint(value) == 0.5)


_UNARY_OPERATORS = {
    ast.UAdd: F.positive,
    ast.USub: F.negative,
    ast.Not: lambda x: _as_number(~_is_truthy(x)),
}
_LOGICAL_OPERATORS = {ast.And: operator.and_, ast.Or: operator.or_}
_COMPARISON_OPERATORS = {
    ast.Lt: _make_nan_safe_comparison(operator.lt),
    ast.LtE: _make_nan_safe_comparison(operator.le),
    ast.Gt: _make_nan_safe_comparison(operator.gt),
    ast.GtE: _make_nan_safe_comparison(operator.ge),
    ast.Eq: _make_nan_safe_comparison(operator.eq),
    ast.NotEq: lambda a, b: 1 - _make_nan_safe_comparison(operator.eq)(a, b),
}
_BINARY_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: _divide,
    ast.Mod: F.try_mod,
    ast.Pow: F.pow,
}
# Maps each function name to (allowed argument counts, implementation).
_FUNCTIONS = {
    "DIV": ((2, 3), lambda a, b, fallback=0.0: finite_or(F.try_divide(a, b), fallback)),
    "IFERROR": ((1, 2), lambda value, fallback=0.0: finite_or(value, fallback)),
    "NUM": ((1,), F.positive),
    "IF": ((3,), lambda condition, a, b: F.when(_is_truthy(condition), a).otherwise(b)),
    "MIN": (range(1, 256), lambda *values: -_greatest(*map(F.negative, values))),
    "MAX": (range(1, 256), _greatest),
    "ABS": ((1,), F.abs),
    "ROUND": ((1,), _round_half_up),
}

# Operator aliases familiar from spreadsheets and scripts. Quoted names are left unchanged.
_OPERATOR_ALIASES = {"===": "==", "<>": "!=", "!==": "!=", "&&": " and ", "||": " or "}
_OPERATOR_ALIASES |= {"AND": "and", "OR": "or", "NOT": "not", "if": "IF"}
_TOKEN_PATTERN = re.compile(r"""\"[^"]*"|'[^']*'|[<>=!]+|&&|\|\||\w+""")

# Some operations reference an operand more than once, so expressions grow exponentially with depth.
# Deeper formulas are split into steps of at most this depth, each evaluated once.
_MAX_DEPTH_PER_STEP = 4


@dataclass(frozen=True)
class Formula:
    """A named formula and the ``fields`` it references. The text is validated on construction."""

    name: str
    text: str
    fields: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        if (
            not all(isinstance(part, str) for part in (self.name, self.text))
            or not self.name
        ):
            raise InputError(
                f"invalid formula {self.name!r}: it needs a name and a text"
            )
        try:
            fields = _extract_fields(self._tree())
        except (SyntaxError, ValueError, OverflowError, RecursionError) as error:
            raise InputError(f"invalid formula {self.name!r}: {error}") from error
        object.__setattr__(self, "fields", tuple(dict.fromkeys(fields)))

    def column(
        self, values: Mapping[str, Column], fallback: float | None = 0.0
    ) -> Column:
        """Compile the formula over field ``values``, using ``fallback`` for non-finite results."""
        steps = _split_into_steps(self._tree())
        if len(steps) == 1:
            return finite_or(_compile_node(steps[0], values), fallback)

        def append_step_result(acc: Column, step_index: Column) -> Column:
            bindings = {**values, **{i: acc[i] for i in range(len(steps) - 1)}}
            branches = [
                F.when(step_index == i, _compile_node(step, bindings))
                for i, step in enumerate(steps)
            ]
            return F.array_append(acc, F.coalesce(*branches).cast("double"))

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(len(steps) - 1)),
            F.array().cast("array<double>"),
            append_step_result,
            lambda acc: finite_or(acc[len(steps) - 1], fallback),
        )

    def _tree(self) -> ast.expr:
        text = self.text.replace("`", '"').replace("\n", " ").strip()
        normalised_text = _TOKEN_PATTERN.sub(
            lambda token: _OPERATOR_ALIASES.get(token[0], token[0]), text
        )
        return ast.parse(normalised_text, mode="eval").body


def _extract_fields(node: ast.expr) -> list[str]:
    match node:
        case ast.Name(id=name) | ast.Constant(value=str(name)):
            return [name]
        case ast.Constant(value=int() | float() as number) if not math.isnan(number):
            return []
        case ast.Compare(left=left, ops=[op], comparators=[right]) if (
            type(op) in _COMPARISON_OPERATORS
        ):
            return _extract_fields(left) + _extract_fields(right)
        case ast.BoolOp(values=conditions):
            return [
                field_name
                for condition in conditions
                for field_name in _extract_fields(condition)
            ]
        case ast.UnaryOp(op=op, operand=operand) if type(op) in _UNARY_OPERATORS:
            return _extract_fields(operand)
        case ast.BinOp(left=left, op=op, right=right) if type(op) in _BINARY_OPERATORS:
            return _extract_fields(left) + _extract_fields(right)
        case ast.Call(func=ast.Name(id=name), args=args, keywords=[]):
            if name.upper() in _FUNCTIONS and len(args) in _FUNCTIONS[name.upper()][0]:
                return [
                    field_name for arg in args for field_name in _extract_fields(arg)
                ]
    raise ValueError(f"{ast.unparse(node)} is not allowed")


def _split_into_steps(tree: ast.expr) -> list[ast.expr]:
    """Split an AST into shallow steps in evaluation order, referencing earlier results by index."""
    steps: list[ast.expr] = []

    class StepExtractor(ast.NodeTransformer):
        def visit(self, node: ast.AST) -> ast.AST:
            if (
                _get_tree_depth(self.generic_visit(node)) < _MAX_DEPTH_PER_STEP
                and node is not tree
            ):
                return node
            steps.append(node)
            return ast.Name(id=len(steps) - 1)

    StepExtractor().visit(tree)
    return steps


def _get_tree_depth(node: ast.AST) -> int:
    operands = [
        child for child in ast.iter_child_nodes(node) if isinstance(child, ast.expr)
    ]
    return max((_get_tree_depth(operand) + 1 for operand in operands), default=0)


def _compile_node(node: ast.expr, values: Mapping[str | int, Column]) -> Column:
    match node:
        case ast.Name(id=name) | ast.Constant(value=str(name)):
            return values[name]
        case ast.UnaryOp(op=op, operand=operand):
            return _UNARY_OPERATORS[type(op)](_compile_node(operand, values))
        case ast.BinOp(left=left, op=op, right=right):
            return _BINARY_OPERATORS[type(op)](
                _compile_node(left, values), _compile_node(right, values)
            )
        case ast.Compare(left=left, ops=[op], comparators=[right]):
            return _COMPARISON_OPERATORS[type(op)](
                _compile_node(left, values), _compile_node(right, values)
            )
        case ast.BoolOp(op=op, values=conditions):
            predicates = [
                _is_truthy(_compile_node(condition, values)) for condition in conditions
            ]
            return _as_number(reduce(_LOGICAL_OPERATORS[type(op)], predicates))
        case ast.Call(func=ast.Name(id=name), args=args):
            return _FUNCTIONS[name.upper()][1](
                *[_compile_node(arg, values) for arg in args]
            )
    return F.lit(float(node.value))


def source_fields(formulas: Sequence[Formula]) -> list[str]:
    """Return the fields that the formulas read from the source, not from an earlier formula."""
    fields, defined_names = [], set()
    for formula in formulas:
        fields += [name for name in formula.fields if name not in defined_names]
        defined_names.add(formula.name)
    return list(dict.fromkeys(fields))


class Calculation:
    """Accumulates parsed numeric columns and formula results on a source, exposed as ``rows``.

    Added columns use internal aliases, so user-defined names cannot collide with existing columns.
    Each field is parsed once, regardless of how many formulas and layouts reference it.
    """

    def __init__(self, source: DataFrame):
        self.source, self.rows = source, source
        self._numbers: dict[str, Column] = {}
        self._added = 0

    def numbers(self, fields: Sequence[str]) -> dict[str, Column]:
        """Parse the numeric prefix of each given source field, treating null as 0."""
        require_columns(self.source, fields, "the source of the formulas")
        new_aliases = {
            name: self._new_name()
            for name in dict.fromkeys(fields)
            if name not in self._numbers
        }
        parsed_columns = {
            alias: to_numeric_value(self.source.schema[name])
            for name, alias in new_aliases.items()
        }
        self.rows = with_computed_columns(self.rows, **parsed_columns)
        self._numbers |= {name: F.col(alias) for name, alias in new_aliases.items()}
        return {name: self._numbers[name] for name in fields}

    def results(
        self, formulas: Sequence[Formula], fallback: float | None
    ) -> dict[str, Column]:
        """Return each formula's result column, using ``fallback`` for non-finite values.

        Later formulas can reference earlier ones.
        """
        values = self.numbers(source_fields(formulas))
        results = {}
        for formula in formulas:
            alias = self._new_name()
            self.rows = self.rows.withColumn(alias, formula.column(values, fallback))
            results[formula.name], values[formula.name] = F.col(alias), null_to_zero(
                alias
            )
        return results

    def _new_name(self) -> str:
        self._added += 1
        return f"_calculated_{self._added}"


def with_results(calculation: Calculation, results: Mapping[str, Column]) -> DataFrame:
    """Select the source columns and named results, rejecting names that differ only in case."""
    columns = {name: F.col(quoted(name)) for name in calculation.source.columns} | dict(
        results
    )
    lowercase_names = [name.lower() for name in columns]
    if conflicting_names := [
        name for name in results if lowercase_names.count(name.lower()) > 1
    ]:
        raise InputError(
            f"the formula {conflicting_names[0]!r} differs from another field only in case"
        )
    return calculation.rows.select(
        *[column.alias(name) for name, column in columns.items()]
    )


def with_formulas(
    df: DataFrame, formulas: Sequence[Formula], fallback: float | None = 0.0
) -> DataFrame:
    """Add one column per formula, in order. Later formulas can reference earlier ones.

    Fields are parsed by their numeric prefix, with null treated as 0. Non-finite results are
    replaced with ``fallback``.
    """
    calculation = Calculation(df)
    return with_results(calculation, calculation.results(formulas, fallback))

"""Expose the cleaning and parsing column functions as Spark SQL functions.

Each function body is generated from the column expression that the jobs use, so the two stay in
sync. Spark inlines SQL functions into the query, so execution stays inside the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stallwise.functions import dates, keys, numbers, text


class SqlFunction(NamedTuple):
    """A SQL function's parameter declarations and the callable that builds its body."""

    parameters: tuple[str, ...]
    expression: Callable[..., Column]


_CELL_PARSERS = (
    text.trimmed,
    text.is_filled,
    dates.day_of,
    dates.any_day,
    numbers.plain_number,
    numbers.strict_number,
    numbers.loose_number,
    numbers.leading_number,
    numbers.unsigned_number,
    keys.clean_id,
)
_FALLBACK_PARAM = "fallback DOUBLE DEFAULT 0"

FUNCTIONS = {
    parser.__name__: SqlFunction(("cell STRING",), parser) for parser in _CELL_PARSERS
} | {
    "iferror": SqlFunction(("number DOUBLE", _FALLBACK_PARAM), numbers.finite_or),
    "safe_div": SqlFunction(
        ("dividend DOUBLE", "divisor DOUBLE", _FALLBACK_PARAM),
        lambda a, b, fallback: numbers.finite_or(F.try_divide(a, b), fallback),
    ),
}

# Match string literals, quoted identifiers and comments as single tokens to skip their contents.
_TOKEN_PATTERN = re.compile(
    r"""(?is)'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\b(div)\s*\(|[(),]"""
)


def rewrite_div_calls(statement: str) -> str:
    """Rewrite formula-style ``DIV(a, b)`` calls as ``safe_div(a, b)``.

    Spark reserves ``DIV`` for integer division, which remains available as ``a DIV b``.
    """
    paren_stack, call_offsets = [], set()
    for token in _TOKEN_PATTERN.finditer(statement):
        if token[1] or token[0] == "(":
            paren_stack.append(token)
        elif token[0] == ")":
            del paren_stack[-1:]
        elif token[0] == "," and paren_stack and paren_stack[-1][1]:
            call_offsets.add(paren_stack[-1].start())
    return _TOKEN_PATTERN.sub(
        lambda token: "safe_" * (token.start() in call_offsets) + token[0], statement
    )


def register_functions(spark: SparkSession, names: Iterable[str] = FUNCTIONS) -> None:
    """Register the named FUNCTIONS (all by default) as temporary functions in the session."""
    for name in names:
        parameters, expression = FUNCTIONS[name]
        signature = [parameter.split()[:2] for parameter in parameters]
        input_df = spark.range(0).selectExpr(
            *[f"{sql_type}(NULL) AS {param}" for param, sql_type in signature]
        )
        result_df = input_df.select(
            expression(*[F.col(param) for param, _ in signature]).alias("result")
        )
        body = (
            result_df._jdf.queryExecution()
            .analyzed()
            .expressions()
            .head()
            .child()
            .sql()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({', '.join(parameters)}) RETURN {body}"
        )

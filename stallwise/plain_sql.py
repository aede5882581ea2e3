"""Plain SQL equivalents of the predefined queries, used to validate results without Spark.

The statements use the DuckDB dialect and expect each table to be registered as a view of the same
name. In a ``.sql`` file, the macro ``<<name>>`` or ``<<name: first | second>>`` expands to another
query's statement or a section of ``plans/terms.sql``, with arguments replacing ``$1`` and ``$2``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SECTION_PATTERN = re.compile(r"^-- term (\w+):.*$", re.MULTILINE)
_COMMENT_PATTERN = re.compile(r"^--.*$", re.MULTILINE)
_INNERMOST_MACRO_PATTERN = re.compile(r"<<(\w+)(?::((?:(?!<<|>>).)*))?>>", re.DOTALL)


def statement(name: str) -> str:
    """Return the fully expanded SQL statement for the named query."""
    return expand_macros(_load_macro_definitions()[name])


def expand_macros(sql: str) -> str:
    """Replace every ``<<...>>`` macro in the SQL with its parenthesized definition."""
    while _INNERMOST_MACRO_PATTERN.search(sql):
        sql = _INNERMOST_MACRO_PATTERN.sub(_substitute_macro, sql)
    return sql


def _substitute_macro(use: re.Match[str]) -> str:
    arguments = [argument.strip() for argument in (use[2] or "").split(" | ")]
    return "({})".format(
        re.sub(
            r"\$(\d)",
            lambda m: arguments[int(m[1]) - 1],
            _load_macro_definitions()[use[1]],
        )
    )


@cache
def _load_macro_definitions() -> dict[str, str]:
    sql_files = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.rglob("*.sql")
    }
    _, *sections = _SECTION_PATTERN.split(sql_files.pop("terms"))
    definitions = sql_files | dict(zip(sections[::2], sections[1::2], strict=True))
    return {
        name: _COMMENT_PATTERN.sub("", sql).strip() for name, sql in definitions.items()
    }

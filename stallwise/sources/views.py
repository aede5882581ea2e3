"""Register seller tables and labelled uploads as temporary views and run user SQL on them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stallwise.errors import InputError
from stallwise.functions.sql_functions import (
    FUNCTIONS,
    register_functions,
    rewrite_div_calls,
)
from stallwise.operators.columns import quoted
from stallwise.sources.tables import SellerData

# Plan nodes that can read from a source not named in the SQL text.
_OPAQUE_PLAN_NODES = {
    "PlanWithUnresolvedIdentifier": "IDENTIFIER(...)",
    "ScriptTransformation": "TRANSFORM ... USING",
}


def create_views(data: SellerData, names: Iterable[str] | None = None) -> None:
    """Register the named sources (default: all) as temporary views. Unknown names are rejected."""
    canonical_names = {name.lower(): name for name in data.names()}
    for name in data.names() if names is None else names:
        data[canonical_names.get(name.lower(), name)].createOrReplaceTempView(
            quoted(name)
        )


def run_sql(
    data: SellerData, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a single SQL query against the sources in ``data``, binding ``:name`` parameters.

    The query may use the :mod:`~stallwise.functions.sql_functions`. Non-query statements are
    rejected, as are queries that read a path, or a table or view that is not in ``data``. This
    restricts a query to known sources but is no substitute for cluster access control.
    """
    spark = data.spark
    statement = rewrite_div_calls(statement)
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
        create_views(data, dict.fromkeys(_find_referenced_tables(plan, frozenset())))
        register_functions(
            spark, FUNCTIONS.keys() & set(re.findall(r"\w+", statement.lower()))
        )
        return spark.sql(statement, dict(parameters or {}))
    except AnalysisException as error:
        raise InputError(
            f"the statement cannot run: {error.getMessage().strip()}"
        ) from error


def _find_referenced_tables(
    plan: JavaObject, cte_names: frozenset[str]
) -> Iterator[str]:
    """Yield the table names referenced by a parsed plan, excluding CTEs that are in scope."""
    node_name = plan.nodeName()
    subqueries = _seq_to_list(plan.innerChildren())
    if node_name in _OPAQUE_PLAN_NODES:
        yield _OPAQUE_PLAN_NODES[node_name]
    elif node_name == "UnresolvedRelation":
        parts = _seq_to_list(plan.multipartIdentifier())
        if len(parts) > 1 or parts[0].lower() not in cte_names:
            yield parts[0] if len(parts) == 1 else ".".join(map(quoted, parts))
    elif node_name == "UnresolvedWith":
        for cte in subqueries:
            prior_names = cte_names
            cte_names = cte_names | {cte.alias().lower()}
            yield from _find_referenced_tables(
                cte, cte_names if plan.allowRecursion() else prior_names
            )
        subqueries = []
    for child in (*subqueries, *_seq_to_list(plan.children())):
        yield from _find_referenced_tables(child, cte_names)


def _seq_to_list(scala_seq: JavaObject) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]

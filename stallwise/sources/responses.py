"""Read JSON API responses from the ``api_responses`` table or from files in a folder.

A valid body is exactly one JSON value; for duplicate keys, the last value is used. An invalid
body yields no rows, not even partial results. A saved response's metadata comes from its path::

    answers/kind=campaign_report/subject=50000001/date_from=2025-09-01/date_to=2025-09-07/41_a.json

The file name's numeric prefix is its ``response_id``. Subfolders that do not apply are omitted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.json_values import END_SENTINEL, parse_json_strict
from stallwise.operators.columns import (
    require_columns,
    explode_with_position,
    with_computed_columns,
)
from stallwise.operators.partitions import repartition_small_scan
from stallwise.sources import delimited
from stallwise.sources.files import EMPTY, Inbox
from stallwise.workspace import checkpoint

# JSON paths to the entries of each response kind; the first path that holds an array is used.
# A campaign report may also be nested under its campaign id.
ENTRY_PATHS = {
    "campaign_list": ("list", ""),
    "campaign_report": ("report.rows",),
    "product_report": ("rows", "report.rows"),
    "stock_page": ("result.rows",),
    "attribute_page": ("result",),
    "field_schema": ("items",),
    "record_page": ("items",),
}

# Later responses, and later entries within a response, sort last.
ENTRY_ORDER = ("response_id", "row_no")

METADATA_COLUMNS = ("kind", "subject", "date_from", "date_to")

FAILURES = "failures"
FAILURES_SCHEMA = (
    "response_id bigint, kind string, subject string, date_from date, reason string"
)

# Bodies below this size cannot reach Spark's 128 MB limit for a single variant value.
LARGE_BYTES = 16 * 2**20

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def get_response_inbox(spark: SparkSession, folder: str) -> Inbox:
    """Return an inbox for a folder of saved responses."""
    return Inbox(spark, folder, labels=METADATA_COLUMNS)


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of saved responses as a drop-in replacement for ``api_responses``."""
    return read_inbox_responses(get_response_inbox(spark, folder))


def read_inbox_responses(inbox: Inbox, condition: str = "true") -> DataFrame:
    """Return one row per file, with its ``file_name`` and a ``problem`` if it is unreadable.

    Filters on the response id or metadata are pushed down to paths, so other files are not opened.
    """
    decoded_df = with_computed_columns(
        inbox.contents(condition), body=delimited.decode_utf8("file_bytes")
    )
    checked_df = decoded_df.withColumn(
        "problem", F.when(F.isnull("body"), delimited.NOT_UTF8_ERROR)
    )
    skipped_df = checkpoint(
        inbox.too_large(condition).union(inbox.passed_over())
    ).coalesce(1)
    return checked_df.unionByName(skipped_df, allowMissingColumns=True).selectExpr(
        "file_id AS response_id",
        "received_at AS fetched_at",
        "kind",
        "subject",
        "try_cast(date_from AS date) AS date_from",
        "try_cast(date_to AS date) AS date_to",
        "body",
        "file_name",
        f"nullif(problem, '{EMPTY}') AS problem",
    )


def filter_responses_by_kind(responses_df: DataFrame, *kinds: str) -> DataFrame:
    """Filter raw responses, or the output of :func:`parse_responses`, to the given kinds."""
    content_col = "items" if "items" in responses_df.columns else "body"
    require_columns(
        responses_df, ["response_id", "kind", "subject", content_col], "api_responses"
    )
    return responses_df.filter(F.col("kind").isin(*kinds))


def repartition_for_explode(responses_df: DataFrame, kind: str) -> DataFrame:
    """Filter to a kind with many rows per response, repartitioning raw input for parallelism."""
    filtered_df = filter_responses_by_kind(responses_df, kind)
    return (
        filtered_df
        if "items" in responses_df.columns
        else repartition_small_scan(filtered_df, "response_id")
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each ``body`` with its entries as variant ``items``, or a failure ``reason``.

    A large body is parsed with the declared schema for its kind, where only individual entries are
    variants. The variant size limit therefore applies per entry and does not cap their number.
    """
    if "items" in responses_df.columns:
        return responses_df
    is_large = f"octet_length(body) > {LARGE_BYTES}"
    small_body = F.expr(f"IF({is_large}, NULL, body)")
    docs_df = with_computed_columns(
        responses_df, doc=parse_json_strict(small_body, responses_df.sparkSession)
    )

    # The parser stops after the first value, so check that it reaches a sentinel after the body.
    wrapped_body = f"""'{{"answer":' || body || ',"mark":"{END_SENTINEL}"}}'"""
    is_valid_json = f"""from_json({wrapped_body}, 'mark string', {_STRICT_JSON_OPTIONS}).mark = '{END_SENTINEL}'
                   AND json_array_length('[' || body || ']') = 1"""
    variant_items = _build_items_expr(
        "doc", "try_cast(doc AS map<string, variant>)[subject]", _variant_array_expr
    )
    json_items = _build_items_expr(
        "body", "from_json(body, 'map<string, string>')[subject]", _json_array_expr
    )
    content_expr = f"""
        CASE WHEN doc IS NOT NULL THEN struct({variant_items} AS items)
             WHEN {is_large} AND {is_valid_json} THEN struct({json_items} AS items) END"""
    no_body_reason = (
        "nvl(problem, 'no body')" if "problem" in responses_df.columns else "'no body'"
    )
    reason_expr = f"IF(body IS NULL, {no_body_reason}, IF(content IS NULL, 'not valid JSON', NULL)) AS reason"
    # Wrapping in a lambda stops Spark from generating code for all branches or evaluating any early.
    lazy_content = F.expr(f"transform(array(0), unused -> {content_expr})[0]")
    return with_computed_columns(docs_df, content=lazy_content).selectExpr(
        "* EXCEPT (body, doc, content)", "content.items", reason_expr
    )


def unreadable(responses_df: DataFrame) -> DataFrame:
    """Return the responses whose body cannot be parsed, with the failure reason."""
    failed_df = parse_responses(responses_df).filter("reason IS NOT NULL")
    return failed_df.selectExpr("response_id", "kind", "subject", "date_from", "reason")


def explode_entries(
    responses_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each response into one row per entry.

    The result has ``response_id``, the ``keep_cols``, the response's ``row_count``, a one-based
    ``row_no`` and the variant ``entry``.
    """
    items_df = parse_responses(responses_df).select("response_id", *keep_cols, "items")
    counted_df = items_df.withColumn("row_count", F.array_size("items"))
    return explode_with_position(counted_df, "items", "row_no", "entry").drop("items")


def _build_items_expr(
    response_expr: str,
    nested_report_expr: str,
    build_array_expr: Callable[[str, str], str],
) -> str:
    nested_items = build_array_expr(nested_report_expr, *ENTRY_PATHS["campaign_report"])
    cases = [
        f"WHEN kind = 'campaign_report' AND array_size({nested_items}) > 0 THEN {nested_items}"
    ]
    for kind, paths in ENTRY_PATHS.items():
        candidates = ", ".join(build_array_expr(response_expr, path) for path in paths)
        cases.append(f"WHEN kind = '{kind}' THEN coalesce({candidates})")
    return f"CASE {' '.join(cases)} END"


def _variant_array_expr(value: str, path: str) -> str:
    return f"try_variant_get({value}, '{f'$.{path}'.rstrip('.')}', 'array<variant>')"


def _json_array_expr(text: str, path: str) -> str:
    schema = "array<variant>"
    keys = path.split(".") if path else []
    for key in reversed(keys):
        schema = f"struct<{key}: {schema}>"
    return ".".join([f"from_json({text}, '{schema}')", *keys])

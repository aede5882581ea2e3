"""Parse export files into string columns named as in the stored tables.

Large delimited files in a folder are read with Spark's CSV reader. Small files, workbooks and files
stored in a table column are parsed with Spark expressions, handling differing headers in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.dates import day_of
from stallwise.functions.text import empty_to_null
from stallwise.operators.columns import named, with_computed_columns
from stallwise.operators.days import ALL_DAYS, DaySelection
from stallwise.operators.joins import broadcast_or_salted_join
from stallwise.plans.imports.layouts import SEPARATOR, ExportLayout
from stallwise.sources import csv_files, delimited
from stallwise.sources.decoding import workbook_to_text
from stallwise.sources.files import (
    EMPTY,
    FILE_KEY,
    Inbox,
    has_extension,
    build_uri_filter,
    build_extension_filter,
)
from stallwise.workspace import checkpoint

ROW_HASH_COLUMN = "row_md5"

# All source file headers, mapped or not, and the row's value for each. Empty strings become null.
RAW_COLUMNS = ("headers", "cells")

# The 1-based position of each layout column in a row's cells.
POSITIONS_COLUMN = "positions"

_FILE_COLUMNS = (*FILE_KEY, "received_at")


def parse_export_files(
    files: DataFrame, layout: ExportLayout, days: DaySelection = ALL_DAYS
) -> DataFrame:
    """Parse export files into one row per data record, without a shuffle.

    Returns the file columns, ``row_no``, ``RAW_COLUMNS``, the layout columns, ``row_md5`` and
    ``POSITIONS_COLUMN``. The header is the first non-blank row at or after ``start_row``, and
    ``row_no`` increases within a file. Empty cells and missing columns are null. Rows outside
    ``days`` have their content nulled but keep ``row_no``, so they can still be counted. A file
    with a ``problem`` or no data yields one row with a null ``row_no``.
    """
    file_records = _read_file_records(files, layout)
    with_metadata = with_computed_columns(
        file_records,
        file=_build_file_metadata(F.col("header"), F.col("problem"), layout),
    )
    data_records = F.expr(
        "IF(file.problem IS NULL, slice(records, 2, array_size(records)), NULL)"
    )
    exploded = with_metadata.select(
        *_FILE_COLUMNS,
        "file",
        F.posexplode_outer(data_records).alias("row_no", "record"),
    )
    cells = F.transform(delimited.cells("record", F.lit(SEPARATOR)), empty_to_null)
    return _apply_layout(with_computed_columns(exploded, cells=cells), layout, days)


def parse_inbox(
    inbox: Inbox, layout: ExportLayout, days: DaySelection = ALL_DAYS
) -> DataFrame:
    """Parse a folder like :func:`parse_export_files`, supporting delimited files of any size.

    Delimited files may be gzip- or bzip2-compressed. A valid file with no data yields no rows.
    """
    large_file_dfs, whole_file_filter = [], "true"
    if inbox.has_large_files():
        is_text = (
            f"NOT {build_extension_filter('xlsx')}" if layout.workbooks else "true"
        )
        is_large = f"{inbox.is_large} AND {is_text}"
        large_files = _inspect_large_files(inbox, is_large)
        valid_files = large_files.filter("problem IS NULL")
        whole_file_filter = f"NOT ({is_large}) OR {build_uri_filter(valid_files.filter('line_end IS NULL'))}"
        rejected = large_files.filter("problem IS NOT NULL").select(
            *FILE_KEY, "problem"
        )
        large_file_dfs = [
            *_scan_large_files(
                valid_files.filter("line_end IS NOT NULL"), layout, days
            ),
            rejected,
        ]
    whole_file_rows = parse_export_files(
        inbox.contents(whole_file_filter), layout, days
    )
    parsed = whole_file_rows.filter("row_no IS NOT NULL OR problem IS NOT NULL")
    for df in (*large_file_dfs, inbox.too_large(whole_file_filter)):
        parsed = parsed.unionByName(df, allowMissingColumns=True)
    return parsed


def build_header_report(files: DataFrame, layout: ExportLayout) -> DataFrame:
    """Report the matched header and match type for each file and hash column."""
    headers = F.col("headers")
    positions = {
        "exact": layout.places(headers, exact=True),
        "col_no": layout.places(headers),
    }

    def build_match_struct(column: str) -> Column:
        column_positions = {
            name: values[list(layout.aliases).index(column)]
            for name, values in positions.items()
        }
        return F.struct(*named(key_column=F.lit(column), **column_positions))

    matches = F.inline(F.array(*map(build_match_struct, layout.hash_columns)))
    match_kind = "IF(exact > 0, 'exact', IF(col_no > 0, 'contains', 'missing'))"
    return (
        _read_file_records(files, layout)
        .select(*FILE_KEY, "header", matches)
        .selectExpr(
            *FILE_KEY,
            "key_column",
            f"{match_kind} AS match_kind",
            "col_no",
            "get(header, col_no - 1) AS header_text",
        )
    )


def extract_layout_columns(layout: ExportLayout) -> dict[str, Column]:
    """Build expressions that extract the layout columns from ``cells`` by ``POSITIONS_COLUMN``."""
    return {
        name: F.expr(f"get(cells, {POSITIONS_COLUMN}[{i}] - 1)")
        for i, name in enumerate(layout.aliases)
    }


def _inspect_large_files(inbox: Inbox, condition: str) -> DataFrame:
    """Validate and profile each large file, reporting any error in ``problem``."""
    corrupt_archives = inbox.damaged_archives()
    chunks = inbox.pieces(
        f"{condition} AND NOT {build_uri_filter(corrupt_archives)}"
    ).withColumns(inbox.details())
    decoded = with_computed_columns(
        chunks, text=F.expr("try_validate_utf8(string(file_bytes))")
    )
    is_header_candidate = (
        "transform(records, (row, n) -> n + 1 >= start_row AND row <> '')"
    )
    leading_records = F.expr(
        f"slice(records, 1, int(nullif(array_position({is_header_candidate}, true), 0)))"
    )
    profiles = csv_files.profile_files(
        decoded.withColumn("separator", F.lit(SEPARATOR)),
        _FILE_COLUMNS,
        leading_records,
    )
    errors_by_check = {
        "is_text": delimited.NOT_UTF8_ERROR,
        "quoting": delimited.MALFORMED_QUOTES_ERROR,
    }
    error = F.coalesce(
        *[F.when(~F.col(check), message) for check, message in errors_by_check.items()]
    )
    unreadable_files = corrupt_archives.withColumns(inbox.details()).select(
        *FILE_KEY, "problem"
    )
    files = profiles.withColumn("problem", error).unionByName(
        unreadable_files, allowMissingColumns=True
    )
    return checkpoint(files)


def _scan_large_files(
    files: DataFrame, layout: ExportLayout, days: DaySelection
) -> list[DataFrame]:
    """Return the parsed rows of the profiled files, and the files missing a hash column."""
    header = delimited.cells(F.element_at("top", -1), F.col("separator"))
    with_metadata = checkpoint(
        files.withColumn("file", _build_file_metadata(header, F.lit(None), layout))
    )
    valid_files = with_metadata.filter("file.problem IS NULL").selectExpr(
        "*", "'utf-8' AS encoding_name", "size(file.headers) AS width"
    )
    cells = csv_files.read_cells(valid_files).withColumnRenamed("place", "row_no")
    joined = broadcast_or_salted_join(
        cells, valid_files.select("uri", *_FILE_COLUMNS, "file"), "uri", ["row_no"]
    )
    rejected = with_metadata.filter("file.problem IS NOT NULL").select(
        *FILE_KEY, "file.problem"
    )
    return [_apply_layout(joined, layout, days), rejected]


def _read_file_records(files: DataFrame, layout: ExportLayout) -> DataFrame:
    """Decode each file into ``records``, ``header`` and normalized ``headers``, or a read error."""
    text = delimited.decode_utf8("file_bytes")
    error_columns = []
    separator = F.lit(SEPARATOR)
    if layout.workbooks:
        is_workbook = has_extension("xlsx")
        workbook_bytes = F.when(is_workbook, F.col("file_bytes"))
        workbook = workbook_to_text(
            workbook_bytes, F.col("sheet"), SEPARATOR, layout.date_cells
        )
        files = files.withColumn("book", workbook)
        text = F.when(is_workbook, F.col("book.text")).otherwise(text)
        error_columns.append("book.problem")
    parse_error = (
        F.when(F.expr("length(file_bytes) = 0 OR array_size(records) = 0"), EMPTY)
        .when(F.isnull("records"), delimited.NOT_UTF8_ERROR)
        .when(
            ~delimited.all_well_quoted("records", separator),
            delimited.MALFORMED_QUOTES_ERROR,
        )
    )
    records_from_header = (
        "array_remove(slice(records, greatest(start_row, 1), array_size(records)), '')"
    )
    header = F.when(
        F.isnull("problem"), delimited.cells(F.get("records", 0), separator)
    )
    return (
        files.withColumn("records", delimited.records(text, separator))
        .withColumn("problem", F.coalesce(*error_columns, parse_error))
        .withColumn("records", F.expr(records_from_header))
        .withColumn("header", header)
        .withColumn("headers", layout.comparable(F.col("header")))
    )


def _build_file_metadata(
    header: Column, read_error: Column, layout: ExportLayout
) -> Column:
    """Build a struct of a file's ``headers``, layout column positions and ``problem``."""

    def build_struct(positions: Column) -> Column:
        names = list(layout.aliases)
        missing_columns = [
            F.when(positions[names.index(name)].isNull(), name)
            for name in layout.hash_columns
        ]
        header_error = F.concat(
            F.lit("missing columns: "),
            empty_to_null(F.concat_ws(", ", *missing_columns)),
        )
        headers = F.transform(header, empty_to_null)
        return F.struct(
            *named(
                headers=headers,
                at=positions,
                problem=F.coalesce(read_error, header_error),
            )
        )

    positions = F.transform(
        F.array(layout.comparable(header)), lambda normalized: layout.places(normalized)
    )
    return F.transform(positions, build_struct)[0]


def _apply_layout(df: DataFrame, layout: ExportLayout, days: DaySelection) -> DataFrame:
    """Extract the layout columns from ``cells`` using each row's ``file`` metadata."""
    padded_cells = (
        "concat(cells, array_repeat(string(NULL), size(file.headers) - size(cells)))"
    )
    extracted = df.selectExpr(
        *_FILE_COLUMNS,
        "file.problem",
        "bigint(row_no) AS row_no",
        "file.headers",
        f"slice({padded_cells}, 1, size(file.headers)) AS cells",
        f"file.at AS {POSITIONS_COLUMN}",
    ).withColumns(extract_layout_columns(layout))
    is_selected = F.isnotnull("row_no") & days.keeps("day")
    hash_expr = layout.row_hash().alias(ROW_HASH_COLUMN)
    content = F.when(
        is_selected,
        F.struct(*RAW_COLUMNS, *layout.aliases, hash_expr, POSITIONS_COLUMN),
    )
    with_day = extracted.withColumn("day", day_of(layout.day_column))
    return with_computed_columns(with_day, content=content).select(
        *_FILE_COLUMNS, "problem", "row_no", "content.*"
    )

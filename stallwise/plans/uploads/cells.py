"""Parse uploads into one long-format cell table, from which each upload can be reconstructed."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.functions.numbers import money_sum, plain_number
from stallwise.functions.text import empty_to_null, trimmed
from stallwise.models.encodings import EncodingModel, with_encoding
from stallwise.operators.columns import (
    deduplicate_column_names,
    explode_with_position,
    with_computed_columns,
)
from stallwise.operators.joins import broadcast_or_salted_join
from stallwise.operators.pivot_layout import MAX_COLUMNS
from stallwise.operators.small import collect_settings_rows
from stallwise.plans.uploads import formats
from stallwise.sinks.tables import SnapshotTable
from stallwise.sources import csv_files, delimited
from stallwise.sources.decoding import workbook_to_text
from stallwise.sources.files import (
    FILE_KEY,
    REJECTED,
    Inbox,
    has_extension,
    build_uri_filter,
    build_extension_filter,
)
from stallwise.workspace import checkpoint

# Placeholder strings that are parsed as null.
NULL_WORDS = ("NULL", "null", "N/A", "n/a", "NA", "na")

# Padded rows can be far larger than their file, so they are built in chunks of about this many cells.
CELLS_PER_PIECE = 20_000


def parse_uploads(
    files: DataFrame,
    retry_separators: bool = False,
    null_words: Sequence[str] = NULL_WORDS,
) -> DataFrame:
    """Parse each file into chunks of cleaned ``rows`` with ``column_names``, or set ``problem``.

    ``rows_before`` is the chunk's row offset within the file.
    Rows are padded or truncated to the header's width, and those without any value are dropped.
    With ``retry_separators``, other separators are tried if the detected one fails validation.
    """
    is_workbook = has_extension("xlsx")
    decoded = formats.with_detected_format(files, book=_parse_workbook(is_workbook))
    if retry_separators:
        decoded = formats.with_fallback_separator(decoded, files)
    parsed = formats.with_records(
        decoded.withColumn("text", F.coalesce("text", "book.text"))
    )

    header = delimited.header_record()
    header_cells = formats.record_cells(
        F.when(is_workbook, empty_to_null(header)).otherwise(header)
    )
    with_headers = with_computed_columns(
        parsed, column_names=F.transform(header_cells, _column_name)
    )
    non_empty_records = F.filter(
        delimited.body_records(), lambda record: _has_value(record, null_words)
    )
    problem_sql = """
        CASE WHEN length(file_bytes) = 0 THEN 'empty file'
             WHEN text IS NULL THEN coalesce(book.problem, 'unsupported file type')
             WHEN column_names IS NULL THEN 'no header row'
             WHEN size(kept) = 0 THEN 'no data rows' END AS problem"""
    chunk_size_sql = (
        f"int(ceil({CELLS_PER_PIECE} / greatest(array_size(column_names), 1)))"
    )
    chunks_sql = f"""inline_outer(transform(
        sequence(0, greatest(array_size(kept) - 1, 0), {chunk_size_sql}),
        n -> struct(n AS rows_before, slice(kept, n + 1, {chunk_size_sql}) AS piece)))"""
    chunks = (
        with_computed_columns(with_headers, kept=non_empty_records)
        .selectExpr("*", problem_sql)
        .selectExpr("*", chunks_sql)
    )
    rows = F.transform("piece", lambda record: _clean_row(record, null_words))
    return chunks.select(
        *FILE_KEY, "problem", "column_names", "rows_before", rows.alias("rows")
    )


def parse_inbox_uploads(
    inbox: Inbox, retry_separators: bool = False, model: EncodingModel | None = None
) -> DataFrame:
    """Parse a folder of uploads like :func:`parse_uploads`, supporting text files of any size.

    If given, ``model`` selects each file's encoding. Files are read eagerly, so reusing the
    result does not read them again.
    """
    large_file_rows = None
    rejected_dfs = []
    whole_file_filter = "true"
    if inbox.has_large_files():
        large_file_filter = (
            f"{inbox.is_large} AND {build_extension_filter(*formats.TEXT_EXTENSIONS)}"
        )
        files = formats.detect_large_file_dialects(
            inbox, large_file_filter, retry_separators, model
        )
        whole_file_filter = f"NOT ({large_file_filter}) OR {build_uri_filter(files.filter('line_end IS NULL'))}"
        large_file_rows, *rejected_dfs = _scan_tables(
            files.filter("line_end IS NOT NULL")
        )
    whole_files = inbox.contents(whole_file_filter)
    tables = parse_uploads(
        with_encoding(whole_files, model) if model else whole_files, retry_separators
    )
    for rejected in (*rejected_dfs, inbox.too_large(whole_file_filter)):
        tables = tables.unionByName(rejected, allowMissingColumns=True)
    checkpointed = checkpoint(tables)
    return (
        checkpointed
        if large_file_rows is None
        else checkpointed.unionByName(large_file_rows, allowMissingColumns=True)
    )


def explode_cells(tables: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_uploads` into one row per cell, including nulls."""
    cells = explode_with_position(
        _explode_numbered_rows(tables), "row", "col_no", "cell_text"
    )
    column_name_sql = "column_names[col_no - 1] AS column_name"
    return cells.selectExpr(*FILE_KEY, "row_no", "col_no", column_name_sql, "cell_text")


def select_named_columns(tables: DataFrame, names: list[str]) -> DataFrame:
    """Select the named columns from every upload that has all of them.

    Duplicate column names resolve to the leftmost column.
    """
    positions = F.transform(
        F.lit(names), lambda name: F.array_position("column_names", name)
    )
    matching_tables = with_computed_columns(tables, places=positions).filter(
        "NOT array_contains(places, 0)"
    )
    columns = [
        F.expr(f"row[int(places[{n}]) - 1]").alias(name) for n, name in enumerate(names)
    ]
    return _explode_numbered_rows(matching_tables).select(*FILE_KEY, "row_no", *columns)


def ingest_uploads(
    spark: SparkSession,
    source: str,
    target: str,
    sheet: str | int | None = None,
    start_row: int = 1,
    retry_separators: bool = False,
    model: EncodingModel | None = None,
) -> SnapshotTable:
    """Overwrite the table at ``target`` with the cells of the files under ``source``.

    A file's cells are written together, so a filter on ``file_id`` skips most of the table.
    Files that yield no data are recorded with their ``problem`` in the table's ``rejected`` notes.
    """
    inbox = Inbox(spark, source, sheet, start_row)
    tables = parse_inbox_uploads(inbox, retry_separators, model)
    return _write_cells(explode_cells(tables), tables, inbox, target)


def infer_column_types(cells: DataFrame) -> DataFrame:
    """Infer each upload's column types and count the values that casting would lose.

    A column is numeric if any of its cells parses as a number.
    """
    parsed = with_computed_columns(cells, number=plain_number("cell_text"))
    column_stats = parsed.groupBy(*FILE_KEY, "col_no", "column_name").agg(
        F.expr("count(cell_text) AS filled_cells"),
        F.expr("count(number) AS numbers"),
        money_sum("number").alias("total"),
    )
    return column_stats.selectExpr(
        *FILE_KEY,
        "col_no",
        "column_name",
        "IF(numbers > 0, 'number', 'string') AS field_type",
        "filled_cells",
        "IF(numbers > 0, filled_cells - numbers, 0) AS lost_cells",
        "IF(numbers > 0, total, NULL) AS number_sum",
    )


def build_upload_frame(
    cells: DataFrame, file_id: int, lossy: bool = False
) -> DataFrame:
    """Reconstruct one upload as a DataFrame that can be queried and pivoted like a stored table.

    A column is numeric if all its non-null cells are numbers or, with ``lossy``, if any is.
    Duplicate column names are suffixed with their column number.
    """
    upload_cells = cells.filter(F.col("file_id") == file_id)
    columns = sorted(
        collect_settings_rows(
            infer_column_types(upload_cells), MAX_COLUMNS, "columns in an upload"
        )
    )
    if len({column.file_name for column in columns}) != 1:
        raise InputError(f"there is not exactly one upload with the id {file_id}")
    output_columns: dict[str, Column] = {}
    for column in columns:
        cell = F.try_element_at("row", F.lit(column.col_no))
        is_numeric = column.field_type == "number" and (lossy or not column.lost_cells)
        is_duplicate = column.column_name.lower() in map(str.lower, output_columns)
        name = (
            f"{column.column_name}_{column.col_no}"
            if is_duplicate
            else column.column_name
        )
        output_columns[name] = (plain_number(cell) if is_numeric else cell).alias(name)
    row = F.map_from_entries(F.collect_list(F.struct("col_no", "cell_text"))).alias(
        "row"
    )
    return upload_cells.groupBy("row_no").agg(row).select(*output_columns.values())


def union_uploads(cells: DataFrame, file_ids: Collection[int]) -> DataFrame:
    """Union uploads by column name into ``file_id``, ``row_no`` and a string column per header.

    Columns missing from a file are null. Duplicate column names resolve to the leftmost column.
    """
    upload_cells = cells.filter(F.col("file_id").isin(list(file_ids)))
    headers = upload_cells.filter("row_no = 1")
    found_ids = {row.file_id for row in headers.select("file_id").distinct().collect()}
    if missing_ids := sorted(set(file_ids) - found_ids):
        raise InputError(f"there is no upload with the id {missing_ids[0]}")
    positions = headers.groupBy("column_name").agg(F.min("col_no").alias("col_no"))
    position_rows = collect_settings_rows(
        positions.select("col_no", "column_name"), MAX_COLUMNS, "upload columns"
    )
    names = [name for _, name in sorted(position_rows)]
    columns = [
        F.min_by(
            "cell_text", F.when(F.col("column_name") == name, F.col("col_no"))
        ).alias(alias)
        for name, alias in deduplicate_column_names(
            names, [*FILE_KEY, "row_no"]
        ).items()
    ]
    return upload_cells.groupBy(*FILE_KEY, "row_no").agg(*columns).drop("file_name")


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Return each workbook's selected sheet as CSV ``text``, or the error in ``problem``."""
    workbooks = files.filter(has_extension("xlsx"))
    problem_sql = "IF(length(file_bytes) = 0, 'empty file', book.problem) AS problem"
    parsed = with_computed_columns(workbooks, book=_parse_workbook(F.lit(True)))
    return parsed.selectExpr(*FILE_KEY, problem_sql, "book.text")


def extract_sheet_cells(workbooks: DataFrame) -> DataFrame:
    """Extract raw non-empty cells and their sheet positions from :func:`parse_workbooks` output."""
    separator = F.lit(",")
    rows = explode_with_position(
        workbooks, delimited.records("text", separator), "row_no", "record"
    )
    cells = explode_with_position(
        rows, delimited.cells("record", separator), "col_no", "cell_text"
    )
    return cells.filter("cell_text <> ''").select(
        *FILE_KEY, "row_no", "col_no", "cell_text"
    )


def ingest_workbooks(
    spark: SparkSession, source: str, target: str, sheet: str | int | None = None
) -> SnapshotTable:
    """Store the cells of every workbook under a folder; unreadable ones go to ``rejected``."""
    inbox = Inbox(spark, source, sheet)
    workbooks = checkpoint(parse_workbooks(inbox.contents()))
    files = workbooks.select(*FILE_KEY, "problem").union(inbox.too_large())
    return _write_cells(extract_sheet_cells(workbooks), files, inbox, target)


def _write_cells(
    cells: DataFrame, files: DataFrame, inbox: Inbox, target: str
) -> SnapshotTable:
    invalid_files = files.filter("problem IS NOT NULL").select(*FILE_KEY, "problem")
    rejected = invalid_files.union(inbox.passed_over())
    table = SnapshotTable(cells.sparkSession, target)
    table.replace_periods(cells, {REJECTED: rejected})
    return table


def _scan_tables(files: DataFrame) -> list[DataFrame]:
    """Return the profiled files' rows as single-row chunks, and the files with no data rows."""
    header = formats.record_cells(F.element_at("top", -1))
    with_headers = with_computed_columns(
        files, column_names=F.transform(header, _column_name)
    )
    raw_rows = csv_files.read_cells(
        with_headers.withColumn("width", F.array_size("column_names"))
    )
    cleaned = with_computed_columns(
        raw_rows, cells=_clean_cells(F.col("cells"), NULL_WORDS)
    )
    non_empty_rows = csv_files.numbered(
        cleaned.filter("exists(cells, cell -> cell IS NOT NULL)")
    )
    rows = broadcast_or_salted_join(
        non_empty_rows,
        with_headers.select("uri", *FILE_KEY, "column_names"),
        "uri",
        ["place"],
    )
    chunk_columns = [
        "column_names",
        "int(row_no - 1) AS rows_before",
        "array(cells) AS rows",
    ]
    files_without_rows = files.join(
        non_empty_rows.filter("row_no = 1").select("uri"), "uri", "anti"
    )
    return [
        rows.selectExpr(*FILE_KEY, *chunk_columns),
        files_without_rows.selectExpr(*FILE_KEY, "'no data rows' AS problem"),
    ]


def _parse_workbook(is_workbook: Column) -> Column:
    return workbook_to_text(
        F.when(is_workbook, F.col("file_bytes")), F.col("sheet"), ","
    )


def _column_name(cell: Column, place: Column) -> Column:
    return F.coalesce(empty_to_null(trimmed(cell)), F.concat(F.lit("Column_"), place))


def _explode_numbered_rows(tables: DataFrame) -> DataFrame:
    rows = explode_with_position(tables, "rows", "row_no", "row")
    return rows.withColumn("row_no", F.expr("rows_before + row_no"))


def _has_value(record: Column, null_words: Sequence[str]) -> Column:
    truncated_cells = F.slice(
        formats.record_cells(record), 1, F.array_size("column_names")
    )
    return F.exists(truncated_cells, lambda cell: ~F.ltrim(cell).isin("", *null_words))


def _clean_row(record: Column, null_words: Sequence[str]) -> Column:
    width = F.array_size("column_names")
    padded = F.concat(formats.record_cells(record), F.array_repeat(F.lit(""), width))
    return _clean_cells(F.slice(padded, 1, width), null_words)


def _clean_cells(row: Column, null_words: Sequence[str]) -> Column:
    trimmed_cells = F.transform(row, lambda cell: F.ltrim(cell))
    return F.transform(
        trimmed_cells, lambda text: F.when(~text.isin("", *null_words), text)
    )

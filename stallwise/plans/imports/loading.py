"""Load export files into the order and accrual tables.

Exports overlap with each other and with stored data. A row is inserted only if its hash is not
already in the table, so imports are idempotent and safe to rerun after an interruption.

Unmapped headers evolve the schema: each becomes a string column named after the header. The column
is null for rows from files without that header, whether they were imported earlier or later.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions import ColumnOrName
from stallwise.functions.dates import day_of
from stallwise.functions.keys import row_hash
from stallwise.operators.columns import require_columns
from stallwise.operators.days import ALL_DAYS, DaySelection
from stallwise.operators.dedup import first_per_key
from stallwise.operators.evolution import (
    build_evolved_columns,
    collect_column_names,
    drop_added_columns,
)
from stallwise.operators.membership import PLACE
from stallwise.plans.imports.layouts import ACCRUALS, ORDERS, SEPARATOR, ExportLayout
from stallwise.plans.imports.parsing import (
    RAW_COLUMNS,
    POSITIONS_COLUMN,
    ROW_HASH_COLUMN,
    parse_export_files,
    parse_inbox,
    extract_layout_columns,
)
from stallwise.sinks.exports import export_csv
from stallwise.sinks.tables import BY_DAY, PARTITION_COLUMN, AppendTable, InsertCounts
from stallwise.sources.files import FILE_KEY, REJECTED, Inbox
from stallwise.workspace import checkpoint_to_parquet

# Limit file size, because a file with multiline cells is parsed by a single task when read back.
ROWS_PER_EXPORT_FILE = 25_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Imported:
    """The target table, insert counts, rejected files and all parsed rows of an import."""

    table: AppendTable
    counts: InsertCounts
    rejected: DataFrame
    rows: DataFrame


def export_table(spark: SparkSession, path: str, layout: ExportLayout) -> AppendTable:
    """Return the table for an export type, partitioned by the layout's day column."""
    return AppendTable(spark, path, day=day_of(layout.day_column), grain=BY_DAY)


def to_stored_schema(df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Convert rows that already have an ID and load timestamp to the stored table's schema."""
    required_columns = [layout.id_column, "loaded_at", *layout.aliases]
    require_columns(df, required_columns, f"the stored {layout.kind}")
    file_column_types = {
        "file_id": "bigint",
        **dict.fromkeys(RAW_COLUMNS, "array<string>"),
    }
    extra_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in file_column_types.items()
    } | _parse_date_columns(layout)
    enriched = drop_added_columns(df).withColumns(
        {**extra_columns, ROW_HASH_COLUMN: layout.row_hash()}
    )
    return enriched.select(layout.id_column, *_get_stored_columns(layout))


def bootstrap_table(df: DataFrame, target: str, layout: ExportLayout) -> AppendTable:
    """Initialize a table from existing rows, recomputing their hashes. No-op if it exists."""
    table = export_table(df.sparkSession, target, layout)
    if not table.exists():
        table.append(to_stored_schema(df, layout))
    return table


def insert_new_rows(
    table: AppendTable,
    df: DataFrame,
    layout: ExportLayout,
    periods: Collection[str] | None = None,
) -> InsertCounts:
    """Insert rows from :func:`to_stored_schema` with new hashes, keeping the lowest ID per hash.

    ``df`` is scanned several times, so pass its ``periods`` if they are already known. If it was
    materialized with a ``PLACE`` column, full rows are shuffled only once.
    """
    return table.insert_if_absent(
        df,
        ROW_HASH_COLUMN,
        order=[layout.id_column],
        columns=_build_write_columns(table, df.drop(PLACE).columns),
        periods=(
            get_candidate_periods(table, df, layout) if periods is None else periods
        ),
        screen=True,
        place=PLACE if PLACE in df.columns else None,
    )


def import_orders(
    spark: SparkSession, source: str, target: str, days: DaySelection = ALL_DAYS
) -> Imported:
    """Import the order exports under the ``source`` folder into the table at ``target``."""
    return import_inbox(Inbox(spark, source), target, ORDERS, days)


def import_accruals(
    spark: SparkSession,
    source: str,
    target: str,
    days: DaySelection = ALL_DAYS,
    sheet: str | int | None = None,
    date_cells: bool = False,
) -> Imported:
    """Import the accrual reports and workbooks under ``source`` into the table at ``target``.

    With ``date_cells``, date-typed cells are read as dates before rows are filtered and hashed.
    """
    layout = replace(ACCRUALS, date_cells=date_cells)
    return import_inbox(Inbox(spark, source, sheet), target, layout, days)


def import_inbox(
    inbox: Inbox,
    target: str,
    layout: ExportLayout,
    days: DaySelection = ALL_DAYS,
    list_passed_over: bool = True,
) -> Imported:
    """Insert new rows for the selected days, keeping the first occurrence of each duplicate.

    A file that is unreadable or missing a hash column is rejected entirely and recorded with its
    error in the table's ``rejected`` notes. Empty and hidden files anywhere in the folder are
    recorded there too, unless ``list_passed_over`` is false.
    """
    parsed = parse_inbox(inbox, layout, days)
    if list_passed_over:
        unfiltered_inbox = inbox if inbox.only is None else replace(inbox, only=None)
        parsed = parsed.unionByName(
            unfiltered_inbox.passed_over(), allowMissingColumns=True
        )
    return _insert_parsed_rows(parsed, target, layout, days)


def import_files(
    files: DataFrame, target: str, layout: ExportLayout, days: DaySelection = ALL_DAYS
) -> Imported:
    """Import files from the ``export_files`` table, with the semantics of :func:`import_inbox`."""
    return _insert_parsed_rows(
        parse_export_files(files, layout, days), target, layout, days
    )


def _insert_parsed_rows(
    parsed: DataFrame, target: str, layout: ExportLayout, days: DaySelection
) -> Imported:
    table = export_table(parsed.sparkSession, target, layout)
    # The layout columns and hash are redundant with the cells, so derive them after the shuffle.
    layout_columns = extract_layout_columns(layout)
    hash_expr = row_hash(
        [layout_columns[name] for name in layout.hash_columns], layout.hash_separator
    )
    derived_columns = {
        name: value.alias(name)
        for name, value in {**layout_columns, ROW_HASH_COLUMN: hash_expr}.items()
    }
    pruned = parsed.drop(*layout_columns).withColumn(
        PLACE, F.monotonically_increasing_id()
    )
    staged = checkpoint_to_parquet(pruned).withColumns(layout_columns)
    rejected = staged.filter("problem IS NOT NULL").select(*FILE_KEY, "problem")
    extra_columns = {"loaded_at": F.localtimestamp(), **_parse_date_columns(layout)}
    incoming = staged.filter("row_no IS NOT NULL").withColumns(extra_columns)
    unmapped_headers = collect_column_names(
        incoming.select("headers").distinct(), layout.unused(F.col("headers"))
    )
    columns = _build_write_columns(
        table, _get_stored_columns(layout), unmapped_headers, [layout.id_column]
    )
    counts = table.insert_if_absent(
        incoming,
        ROW_HASH_COLUMN,
        order=[*FILE_KEY, "row_no"],
        columns=[
            derived_columns.get(c, c) if isinstance(c, str) else c for c in columns
        ],
        serial=layout.id_column,
        periods=get_candidate_periods(table, incoming, layout, days),
        notes={REJECTED: rejected},
        screen=True,
        place=PLACE,
    )
    log.info("%s: %s", target, counts)
    return Imported(
        table, counts, rejected, staged.select(*parsed.drop(POSITIONS_COLUMN).columns)
    )


def read_imported_rows(table: AppendTable) -> DataFrame:
    """Read the rows that were imported from files."""
    return table.read().filter("file_id IS NOT NULL")


def read_raw_rows(table: AppendTable) -> DataFrame:
    """Read each imported row's raw ``headers`` and ``cells``, in source column order."""
    return read_imported_rows(table).select(ROW_HASH_COLUMN, "file_id", *RAW_COLUMNS)


def get_candidate_periods(
    table: AppendTable,
    df: DataFrame,
    layout: ExportLayout,
    days: DaySelection = ALL_DAYS,
) -> Collection[str] | None:
    """Return the partitions that may hold duplicates of rows in ``df``, or ``None`` for all."""
    if layout.day_column not in layout.hash_columns or not table.exists():
        return None
    selected_days = days.selected()
    return (
        table.periods_in(df)
        if selected_days is None
        else table.periods_of(selected_days)
    )


def write_export(df: DataFrame, target: str, layout: ExportLayout) -> str:
    """Export stored rows as CSV with their preferred headers and return the output folder."""
    export_columns = [
        F.col(column).alias(aliases[0]) for column, aliases in layout.aliases.items()
    ]
    return export_csv(
        df.select(*export_columns), target, SEPARATOR, ROWS_PER_EXPORT_FILE
    )


def compact_orders(order_lines: DataFrame, target: str) -> DataFrame:
    """Deduplicate order lines into a new table, keeping the first per hash, and return its rows.

    Each line also records the number of ``copies`` and the ``last_status`` among them.
    """
    table = export_table(order_lines.sparkSession, target, ORDERS)
    deduplicated = first_per_key(
        order_lines.drop(PARTITION_COLUMN).withColumn(
            ROW_HASH_COLUMN, ORDERS.row_hash()
        ),
        [ROW_HASH_COLUMN],
        ["line_id"],
        copies=F.count("*"),
        last_status=F.max_by("status", "line_id"),
    )
    if not table.exists():
        table.append(deduplicated)
    return table.read(like=deduplicated)


def _build_write_columns(
    table: AppendTable,
    base_columns: Sequence[str],
    headers: Sequence[str] = (),
    reserved_names: Sequence[str] = (),
) -> list[ColumnOrName]:
    """Return the columns to write: base columns, existing and new evolved ones, then the hash."""

    def get_cell(header: str) -> Column:
        return F.get("cells", F.array_position("headers", header).cast("int") - 1)

    evolved_columns = build_evolved_columns(
        table.schema(), headers, [*base_columns, *reserved_names], get_cell
    )
    return [
        *(name for name in base_columns if name != ROW_HASH_COLUMN),
        *evolved_columns,
        ROW_HASH_COLUMN,
    ]


def _parse_date_columns(layout: ExportLayout) -> dict[str, Column]:
    return {
        name: day_of(source_column) for name, source_column in layout.typed_days.items()
    }


def _get_stored_columns(layout: ExportLayout) -> list[str]:
    return [
        "loaded_at",
        "file_id",
        *layout.typed_days,
        *RAW_COLUMNS,
        *layout.aliases,
        ROW_HASH_COLUMN,
    ]

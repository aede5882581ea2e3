"""CSV and JSON exports for users and downstream tools.

Each export writes to a new numbered subdirectory of its target and returns that path. Reading the
part files in filename order preserves the DataFrame's row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, StructField

from stallwise.functions.dates import day_of, midnight_ms
from stallwise.functions.formatting import shortest_number
from stallwise.operators.columns import quoted
from stallwise.sinks.commits import SUCCESS_MARKER_OPTIONS, next_commit_folder

SHEET_TIMEZONE = "+08:00"
RECORD_COLUMN = "record_json"

# Use standard CSV quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    **SUCCESS_MARKER_OPTIONS,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame, target_path: str, separator: str = ",", rows_per_file: int = 0
) -> str:
    """Write UTF-8 CSV with a header in each file. An empty DataFrame yields a header-only file."""
    commit_path = next_commit_folder(df.sparkSession, target_path)
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        commit_path, sep=separator
    )
    return commit_path


def export_json(df: DataFrame, target_path: str) -> str:
    """Write one flat JSON object per row, including null fields."""
    commit_path = next_commit_folder(df.sparkSession, target_path)
    df.write.options(**SUCCESS_MARKER_OPTIONS).json(commit_path, ignoreNullFields=False)
    return commit_path


def export_lines(df: DataFrame, line_column: Column | str, target_path: str) -> str:
    """Write one preformatted line of UTF-8 text per row."""
    commit_path = next_commit_folder(df.sparkSession, target_path)
    df.select(line_column).write.options(**SUCCESS_MARKER_OPTIONS).text(commit_path)
    return commit_path


def with_sheet_record(
    df: DataFrame, zone: str = SHEET_TIMEZONE, text_days: Sequence[str] = ()
) -> DataFrame:
    """Add ``record_json``, the row serialized in the shared-sheet ``{"fields": {...}}`` format.

    Date columns and the string columns named in ``text_days`` are converted to epoch milliseconds
    at midnight in ``zone``. Whole numbers are written without decimals, and null fields are kept.
    """
    fields = df.schema.fields
    fractional_columns = [
        field.name for field in fields if isinstance(field.dataType, FractionalType)
    ]

    def convert_field(field: StructField) -> Column:
        column = quoted(field.name)
        if field.name in text_days:
            return midnight_ms(day_of(column), zone)
        if isinstance(field.dataType, DateType):
            return midnight_ms(column, zone)
        if field.name in fractional_columns:
            return F.get("_numbers", fractional_columns.index(field.name))
        return F.col(column)

    doubles = F.array(*map(quoted, fractional_columns)).cast("array<double>")
    formatted_numbers = F.transform(doubles, shortest_number)
    fields_struct = F.struct(
        *[convert_field(field).alias(field.name) for field in fields]
    )
    record_json = F.to_json(
        F.struct(fields_struct.alias("fields")), {"ignoreNullFields": "false"}
    )
    return (
        df.withColumn("_numbers", formatted_numbers)
        .withColumn(RECORD_COLUMN, record_json)
        .drop("_numbers")
    )


def export_sheet_records(
    df: DataFrame, target_path: str, zone: str = SHEET_TIMEZONE
) -> str:
    """Write every row as a shared-sheet record, one per line."""
    return export_lines(with_sheet_record(df, zone), RECORD_COLUMN, target_path)

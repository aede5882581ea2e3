"""Detect the encoding and separator of each uploaded text file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.text import trimmed
from stallwise.models.encodings import EncodingModel, choose_encodings
from stallwise.operators.columns import explode_with_position, with_computed_columns
from stallwise.operators.joins import broadcast_or_salted_join
from stallwise.sources import csv_files, delimited
from stallwise.sources.decoding import decode_text
from stallwise.sources.files import FILE_KEY, IS_FIRST_PIECE, Inbox, has_extension
from stallwise.workspace import checkpoint, checkpoint_to_parquet

TEXT_EXTENSIONS = ("csv", "tsv", "txt")

# Candidate separators, in tie-breaking order.
SEPARATORS = {"comma": ",", "tab": "\t", "semicolon": ";", "pipe": "|"}
DETECTION_SAMPLE_LINES = 5
MIN_SEPARATOR_SCORE = 0.5

# A separator is valid if this percentage of the first data rows matches the header's column count.
VALIDATION_SAMPLE_ROWS = 10
MIN_VALID_PERCENT = 80


def filter_text_uploads(files: DataFrame) -> DataFrame:
    """Return the non-empty delimited text files."""
    return files.filter(has_extension(*TEXT_EXTENSIONS)).filter(
        "length(file_bytes) > 0"
    )


def separator_char(name_column: str) -> Column:
    """Map a column of separator names to their characters."""
    map_args = [F.lit(item) for pair in SEPARATORS.items() for item in pair]
    return F.try_element_at(F.create_map(*map_args), name_column)


def with_detected_format(files: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add ``encoding_name``, the decoded ``text``, ``separator_name`` and its ``best_score``.

    Separators are scored by frequency and consistency across the first lines. The extension takes
    precedence for tabs: ``.tsv`` always uses them, and ``.csv`` uses commas instead. Non-text files
    get null ``text``. If present, ``chosen_encoding`` is tried first. ``extra_columns`` are added
    in the same step as the text, so that a task needs only one Python worker for all of them.
    """
    text_bytes = F.when(has_extension(*TEXT_EXTENSIONS), F.col("file_bytes"))
    preferred_encoding = F.expr(
        "chosen_encoding" if "chosen_encoding" in files.columns else "string(NULL)"
    )
    decoded = with_computed_columns(
        files, decoded=decode_text(text_bytes, preferred_encoding), **extra_columns
    )
    first_lines = F.transform(
        F.slice(F.split("decoded.head", "\n"), 1, DETECTION_SAMPLE_LINES), trimmed
    )
    sampled = with_computed_columns(decoded, lines=F.array_remove(first_lines, ""))
    scores = F.transform(F.lit(list(SEPARATORS.values())), _score_separator)
    scored = with_computed_columns(sampled, scores=scores).withColumn(
        "best_score", F.array_max("scores")
    )
    best_position = F.expr(
        f"IF(best_score < {MIN_SEPARATOR_SCORE}, 1, int(array_position(scores, best_score)))"
    )
    best_separator = F.try_element_at(F.lit(list(SEPARATORS)), best_position)
    separator = (
        F.when(has_extension("tsv"), "tab")
        .when(has_extension("csv") & (best_separator == "tab"), "comma")
        .otherwise(best_separator)
    )
    return scored.select(
        *files.columns,
        *extra_columns,
        F.expr("decoded.encoding AS encoding_name"),
        "decoded.text",
        separator.alias("separator_name"),
        "best_score",
    )


def with_fallback_separator(detected: DataFrame, files: DataFrame) -> DataFrame:
    """Replace each detected separator that fails validation with a valid one, if any."""
    valid_separators = find_valid_separators(files).selectExpr(
        *FILE_KEY, "separator_name AS better"
    )
    joined = detected.join(valid_separators, list(FILE_KEY), "left")
    return joined.withColumn("separator_name", F.coalesce("better", "separator_name"))


def detect_large_file_dialects(
    inbox: Inbox, condition: str, retry_separators: bool, model: EncodingModel | None
) -> DataFrame:
    """Profile the large text files with :func:`~stallwise.sources.csv_files.profile_files`.

    The result includes ``encoding_name``. The separator is detected from a file's first chunk, by
    the same rule as for a small file. Encoding and quoting are validated across all its chunks.
    """
    chunks = checkpoint_to_parquet(inbox.pieces(condition), csv_files.PIECES_PER_GROUP)
    # Project the first chunk's bytes before aggregating to avoid sorting the bytes of every chunk.
    with_head = with_computed_columns(
        chunks, head=F.when(F.expr(IS_FIRST_PIECE), F.col("file_bytes"))
    )
    head_bytes = F.first("head", ignorenulls=True)
    with_encodings = choose_encodings(
        with_head, ["uri", "modified"], model, file_bytes=head_bytes
    )
    first_chunks = checkpoint(with_encodings.withColumns(inbox.details()))
    detected = with_detected_format(first_chunks)
    if retry_separators:
        detected = with_fallback_separator(detected, first_chunks)
    passthrough_columns = [*FILE_KEY, "encoding_name"]
    dialects = detected.select(
        "uri",
        *passthrough_columns,
        "start_row",
        separator_char("separator_name").alias("separator"),
    )
    decoded = with_computed_columns(
        broadcast_or_salted_join(chunks, dialects, "uri", ["part"]),
        text=decode_text(F.col("file_bytes"), F.col("encoding_name"))["text"],
    )
    return checkpoint(
        csv_files.profile_files(
            decoded,
            passthrough_columns,
            F.expr("slice(records, 1, greatest(start_row, 1))"),
        )
    )


def with_records(decoded: DataFrame) -> DataFrame:
    """Add ``separator``, ``quoting`` and ``records``, derived from ``text`` and ``separator_name``.

    If a file has malformed quoting, all its quotes are treated as literal characters.
    """
    separator = F.col("separator")
    with_separator = decoded.withColumn("separator", separator_char("separator_name"))
    parsed = with_computed_columns(
        with_separator, records=delimited.records("text", separator)
    )
    validated = parsed.withColumn(
        "quoting", delimited.all_well_quoted("records", separator)
    )
    records = F.when(F.col("quoting"), F.col("records")).otherwise(
        delimited.lines("text")
    )
    return with_computed_columns(validated, records=records)


def record_cells(record: Column) -> Column:
    """Split one of the ``records`` from :func:`with_records` into cells."""
    return delimited.cells(record, F.col("separator"), F.col("quoting"))


def find_valid_separators(files: DataFrame) -> DataFrame:
    """Find the first valid separator for each text file, trying the detected one first.

    Also returns parsing statistics for the whole file. All non-key columns are null if no
    separator is valid.
    """
    candidates = F.array_union(F.array("separator_name"), F.lit(list(SEPARATORS)))
    detected = with_detected_format(filter_text_uploads(files)).withColumn(
        "candidates", candidates
    )
    attempts = with_records(
        explode_with_position(
            detected.drop("separator_name"), "candidates", "attempt", "separator_name"
        )
    )
    with_widths = with_computed_columns(
        attempts,
        width=F.array_size(record_cells(delimited.header_record())),
        widths=F.transform(
            delimited.body_records(), lambda row: F.array_size(record_cells(row))
        ),
    )
    sample_sql = f"slice(widths, 1, {VALIDATION_SAMPLE_ROWS})"
    outcome_sql = f"""
        IF(width >= 2 AND size(widths) > 0
           AND 100 * size(filter({sample_sql}, w -> w = width)) >= {MIN_VALID_PERCENT} * size({sample_sql}),
           struct(attempt, separator_name, width AS column_count,
                  bigint(size(widths)) AS data_rows,
                  bigint(size(array_remove(widths, width))) AS ragged_rows,
                  NOT quoting AS quotes_ignored),
           NULL)"""
    outcomes = with_computed_columns(with_widths, outcome=F.expr(outcome_sql))
    first_valid = outcomes.groupBy(*FILE_KEY).agg(F.min("outcome").alias("outcome"))
    return first_valid.select(*FILE_KEY, "outcome.*").drop("attempt")


def _score_separator(mark: Column) -> Column:
    """Score a separator from its per-line counts as ``mean / (max - min + 1)``."""
    counts = F.transform(
        "lines", lambda line: F.length(line) - F.length(F.replace(line, mark))
    )
    total = F.aggregate(counts, F.lit(0), F.try_add)
    divisor = F.array_size(counts) * (F.array_max(counts) - F.array_min(counts) + 1)
    return F.coalesce(F.try_divide(total, divisor), F.lit(0.0))

"""Read large delimited files with one Spark CSV scan per dialect.

Spark's CSV reader is permissive: it replaces invalid bytes and reads past unclosed quotes. It also
needs to know up front whether fields are multiline, and can split a file across tasks only if they
are not. Files are therefore profiled in chunks first, and the small per-chunk profiles are
aggregated per file.

Files with multiline fields bypass that reader. The profile identifies which chunks start inside
quotes, so each chunk is parsed independently and only records that span chunk boundaries are
shuffled for reassembly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.functions.text import empty_to_null
from stallwise.operators.columns import with_computed_columns
from stallwise.operators.dedup import union_all
from stallwise.operators.small import create_local_dataframe
from stallwise.sources import delimited, quoting
from stallwise.sources.files import IS_FIRST_PIECE, ORIGIN, escape_glob_paths
from stallwise.sources.quoting import CR, CRLF, LF, MAX_CELLS, NOT_LINES, OPEN, TOO_WIDE
from stallwise.workspace import checkpoint, checkpoint_to_parquet, write_scratch

_LINE_ENDING_MASK = LF | CRLF | CR
_LF_OR_CRLF = "either"

# Number of staged chunks that a task holds in memory at a time.
PIECES_PER_GROUP = 8

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_JAVA_CHARSETS_CONF = "spark.sql.legacy.javaCharsets"


class Dialect(NamedTuple):
    """CSV format settings that all files in a scan must share.

    ``top_rows`` counts the title rows and the header.
    """

    encoding_name: str
    separator: str
    quoting: bool
    top_rows: int
    width: int


def profile_files(
    chunks_df: DataFrame, passthrough_columns: Sequence[str], header_records: Column
) -> DataFrame:
    """Build one profile row per file from the ``text`` and ``separator`` of its chunks.

    ``header_records`` selects the title rows and header from the ``records`` of a file's first
    chunk and is returned as ``top``. The result also has the ``passthrough_columns``, ``is_text``,
    the :class:`Dialect` fields ``quoting`` and ``top_rows``, ``folders`` (the scratch paths of the
    chunk texts and profiles), and ``line_end``. ``line_end`` is empty if every line is one record.
    It is null for the rare non-splittable file: one with a row that has too many fields, a header
    beyond the first chunk, or multiline fields combined with carriage returns that cannot be
    distinguished from record terminators.
    """
    spark = chunks_df.sparkSession
    chunk_columns = ["uri", *passthrough_columns, "separator", "part"]
    text_path = write_scratch(chunks_df.drop("file_bytes"), PIECES_PER_GROUP)
    text = F.col("text")
    separator = F.col("separator")
    first_chunk_records = F.when(
        F.expr(IS_FIRST_PIECE), delimited.records(text, separator)
    )
    chunk_profiles_df = with_computed_columns(
        with_computed_columns(
            spark.read.parquet(text_path), records=first_chunk_records
        ),
        traits=quoting.profile_chunk(text, separator),
        quotes_returns=text.contains('\r"'),
        top=header_records,
    ).selectExpr(
        *(*chunk_columns, "traits.*", "quotes_returns"),
        "text IS NOT NULL AS is_text",
        "IF(array_size(records) > array_size(top), top, NULL) AS top",
    )
    profile_path = write_scratch(chunk_profiles_df)
    staged_profiles_df = spark.read.schema(chunk_profiles_df.schema).parquet(
        profile_path
    )
    merged_flags_sql = f"""aggregate(
        sort_array(collect_list(struct(part, from_outside, from_inside))), 0,
        (seen, piece) -> (seen & ~{OPEN})
                         | IF(seen & {OPEN} = 0, piece.from_outside, piece.from_inside))"""
    file_profiles_df = staged_profiles_df.groupBy(
        "uri", *passthrough_columns, "separator"
    ).agg(
        F.expr("bool_and(is_text) AS is_text"),
        F.expr(f"{merged_flags_sql} AS quoted_traits"),
        F.expr("bit_or(unquoted) AS plain_traits"),
        F.expr("bool_or(quotes_returns) AS quotes_returns"),
        F.expr("get(collect_list(top), 0) AS top"),
    )
    line_end_flags = f"traits & {_LINE_ENDING_MASK}"
    line_end_sql = rf"""
        CASE WHEN top IS NULL OR traits & {TOO_WIDE} > 0 THEN NULL
             WHEN traits & {NOT_LINES} = 0 THEN ''
             WHEN {line_end_flags} = {LF | CRLF} AND NOT quotes_returns THEN '{_LF_OR_CRLF}'
             ELSE map({LF}, '\n', {CRLF}, '\r\n')[{line_end_flags}] END AS line_end"""
    is_non_blank = r"IF(line_end = '', row RLIKE '[^\\x00-\\x20]', row <> '')"
    return (
        file_profiles_df.withColumn(
            "quoting", F.expr(f"nvl(quoted_traits & {OPEN} = 0, false)")
        )
        .withColumn("traits", F.expr("IF(quoting, quoted_traits, plain_traits)"))
        .selectExpr(
            "uri",
            *passthrough_columns,
            "separator",
            "top",
            "is_text",
            "quoting",
            line_end_sql,
        )
        .withColumn(
            "top_rows", F.expr(f"array_size(filter(top, row -> {is_non_blank}))")
        )
        .withColumn("folders", F.lit([text_path, profile_path]))
    )


def read_cells(files_df: DataFrame) -> DataFrame:
    """Read the ``uri`` and ``cells`` of each data row from profiled files with a :class:`Dialect`.

    Blank rows are skipped, rows are padded or truncated to ``width``, and empty cells become null.
    ``place`` increases monotonically within a file. Only file metadata is collected to the driver,
    which holds the file list for any scan anyway.
    """
    spark = files_df.sparkSession
    uris_by_dialect = defaultdict(list)
    multiline_paths = set()
    metadata_df = files_df.select("uri", "line_end", "folders", *Dialect._fields)
    for uri, line_end, scratch_paths, *dialect in metadata_df.collect():
        if line_end:
            multiline_paths.add(tuple(scratch_paths))
        else:
            uris_by_dialect[Dialect(*dialect)].append(uri)
    scans = [_scan(spark, uris, dialect) for dialect, uris in uris_by_dialect.items()]
    for text_path, profile_path in multiline_paths:
        scans.append(
            _parse_chunks(
                spark.read.parquet(text_path),
                spark.read.parquet(profile_path),
                files_df,
            )
        )
    output_schema = "uri string, place bigint, cells array<string>"
    return (
        union_all(scans) if scans else create_local_dataframe(spark, [], output_schema)
    )


def numbered(df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` per file. ``df`` must retain its scan's partitioning and order.

    Each task counts its own rows, so only the counts are shuffled.
    """
    checkpointed_df = checkpoint_to_parquet(
        df.withColumn("n", F.monotonically_increasing_id())
    )
    split_rows_df = checkpointed_df.withColumn(
        "stretch", F.shiftright("place", _ROW_BITS)
    )
    running_count = F.sum("rows").over(Window.partitionBy("uri").orderBy("stretch"))
    offsets_df = checkpoint(
        split_rows_df.groupBy("uri", "stretch")
        .agg(*map(F.expr, ["count(*) AS rows", "max(n) AS last"]))
        .select("uri", "stretch", (running_count - F.col("last")).alias("shift"))
    )
    joined_df = split_rows_df.join(F.broadcast(offsets_df), ["uri", "stretch"])
    return joined_df.selectExpr(*df.columns, "n + shift AS row_no")


def _scan(spark: SparkSession, uris: list[str], dialect: Dialect) -> DataFrame:
    if dialect.encoding_name not in ("utf-8", "latin-1"):
        spark.conf.set(_JAVA_CHARSETS_CONF, "true")
    column_names = [f"cell_{i}" for i in range(dialect.width)]
    raw_df = spark.read.csv(
        escape_glob_paths(uris),
        schema=", ".join(f"{name} string" for name in column_names),
        encoding=dialect.encoding_name.replace("latin-1", "iso-8859-1"),
        sep=dialect.separator,
        quote='"' if dialect.quoting else "",
        escape='"' if dialect.quoting else "",
        header=dialect.top_rows > 0,
        # A row can span several chunks, so it may be wider than any single chunk profile showed.
        maxColumns=16 * MAX_CELLS,
    )
    block_start_kb = "_metadata.file_block_start DIV 1024"
    rows_df = raw_df.selectExpr(
        ORIGIN[0],
        f"{block_start_kb} AS start",
        f"array({', '.join(column_names)}) AS cells",
    )
    position_sql = f"shiftleft(start, {_ROW_BITS}) + pmod(monotonically_increasing_id(), {2**_ROW_BITS})"
    indexed_df = rows_df.selectExpr("uri", f"{position_sql} AS place", "cells")
    if dialect.top_rows <= 1:
        return indexed_df
    data_rows_df = numbered(indexed_df).filter(F.col("row_no") >= dialect.top_rows)
    return data_rows_df.drop("row_no")


def _parse_chunks(
    chunks_df: DataFrame, chunk_profiles_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Parse multiline files from their profiled chunks, with the same output as :func:`_scan`."""
    multiline_files_df = files_df.filter("line_end <> ''")
    dialects_df = multiline_files_df.selectExpr(
        "uri", "quoting", "width", "array_size(top) AS top_records"
    )
    # One small row per chunk, comparable to the per-split metadata the driver holds for a scan.
    context_df = checkpoint(
        _with_chunk_context(chunk_profiles_df.join(dialects_df, "uri"))
    )
    texts_df = chunks_df.select("uri", "part", "separator", "text")
    requoted_text = F.expr("""IF(starts_open, '"' || text, text)""")
    quoted_records = F.when(
        F.col("quoting"), delimited.records(requoted_text, F.col("separator"))
    )
    exploded_records = F.posexplode_outer(
        quoted_records.otherwise(delimited.lines("text"))
    )

    def explode_records(selected_context_df: DataFrame) -> DataFrame:
        joined_df = texts_df.join(F.broadcast(selected_context_df), ["uri", "part"])
        return joined_df.select(
            *context_df.columns, "separator", exploded_records.alias("n", "record")
        )

    # Only a record truncated at a chunk boundary keeps its trailing line feed.
    is_continuation = "(starts_open AND n = 0)"
    is_truncated = r"endswith(record, '\n')"
    file_columns = ["uri", "separator", "quoting", "width"]
    complete_df = explode_records(context_df).filter(
        f"n >= skipped AND record <> '' AND NOT ({is_continuation} OR {is_truncated})"
    )
    fragments_df = explode_records(
        context_df.filter("starts_open OR ends_open")
    ).filter(f"{is_continuation} OR {is_truncated}")
    fragment_sql = (
        f"struct(piece_no, IF({is_continuation}, substr(record, 2), record) AS text)"
    )
    reassembled_df = fragments_df.groupBy(
        *file_columns, F.expr(f"IF({is_continuation}, ended_before, ended) AS row")
    ).agg(
        F.expr(f"shiftleft(2 * min(piece_no) + 1, {_ROW_BITS}) AS place"),
        F.expr(
            f"array_join(sort_array(collect_list({fragment_sql})).text, '') AS record"
        ),
    )
    indexed_df = complete_df.selectExpr(
        *file_columns, f"shiftleft(2 * piece_no, {_ROW_BITS}) + n place", "record"
    )
    cells = delimited.cells("record", F.col("separator"), F.col("quoting"))
    padding = F.expr("array_repeat(string(NULL), width)")
    padded_cells = F.concat(F.transform(cells, empty_to_null), padding)
    records_df = indexed_df.union(reassembled_df.drop("row"))
    return records_df.select(
        "uri", "place", F.slice(padded_cells, 1, F.col("width")).alias("cells")
    )


def _with_chunk_context(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's number, start and end quote state, and title and header rows to skip.

    ``ended`` is the running count of chunks that contain a record terminator. It identifies the
    record truncated at the end of the chunk.
    """
    file_window = Window.partitionBy("uri").orderBy("part")
    open_from_outside, open_from_inside = (
        f"(quoting AND from_{start_state} & {OPEN} > 0)"
        for start_state in ("outside", "inside")
    )
    # A chunk either ends in a fixed quote state, or propagates its start state unchanged or inverted.
    fixed_state = F.expr(
        f"IF({open_from_outside} <> {open_from_inside}, NULL, int(nvl({open_from_outside}, {open_from_inside})) + flips)"
    )
    last_fixed_state = F.nvl(
        F.last(fixed_state, ignorenulls=True).over(file_window), F.lit(0)
    )
    has_terminator = f"nvl(IF(starts_open, from_inside, from_outside) & {_LINE_ENDING_MASK} > 0, false)"
    return (
        chunks_df.withColumn(
            "piece_no", F.row_number().over(file_window).cast("bigint")
        )
        .withColumn(
            "flips",
            F.count_if(F.expr(f"{open_from_outside} AND NOT {open_from_inside}")).over(
                file_window
            ),
        )
        .withColumn("ends_open", (last_fixed_state + F.col("flips")) % 2 == 1)
        .withColumn("starts_open", F.lag("ends_open", 1, False).over(file_window))
        .withColumn("ended", F.count_if(F.expr(has_terminator)).over(file_window))
        .selectExpr(
            *(
                "uri",
                "part",
                "quoting",
                "width",
                "piece_no",
                "starts_open",
                "ends_open",
                "ended",
            ),
            f"ended - int({has_terminator}) AS ended_before",
            "IF(piece_no = 1, top_records, 0) AS skipped",
        )
    )

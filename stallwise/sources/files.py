"""Read input files from a folder or the ``export_files`` table into a common schema.

A files DataFrame has ``file_id`` (lower means earlier), ``file_name``, ``received_at``,
``sheet``, ``start_row`` and ``file_bytes``. For a folder, the metadata comes from the path::

    inbox/received_at=2025-09-01T06%3A00/sheet=Data/start_row=3/41_stock.xlsx

The id is the file name's ``<number>_`` prefix, falling back to the modification time in
milliseconds. The subfolders are optional and percent-encoded, like Spark partition directories.
``received_at`` defaults to the file's modification time in UTC.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.text import (
    empty_to_null,
    extract_or_null,
    matches,
    replace_literal,
)
from stallwise.operators.columns import to_sql_literal
from stallwise.operators.partitions import repartition_small_scan
from stallwise.operators.small import create_local_dataframe
from stallwise.session import limit_listing_parallelism, set_conf_if_unset
from stallwise.sources.decoding import check_archive_integrity, chunk_lines
from stallwise.workspace import checkpoint, list_hidden_paths, list_input_files

FILE_KEY = ("file_id", "file_name")
REJECTED = "rejected"
REJECTED_SCHEMA = "file_id bigint, file_name string, problem string"

EMPTY = "empty file"
HIDDEN = "skipped: the name starts with _ or a dot"
TOO_LARGE = "too large to be read as a whole"

# Maximum size of a single Spark value.
MOST_FILE_BYTES = 2**31 - 2**10

# Maximum number of new files to select by name. Above this, all are read and known ones dropped.
MOST_NAMED_FILES = 20_000

ORIGIN = ("_metadata.file_path AS uri", "_metadata.file_modification_time AS modified")

# Spark's text and CSV readers decompress files with these extensions.
IS_ARCHIVE = (
    "_metadata.file_name RLIKE '(?i)[.](gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$'"
)

IS_FIRST_PIECE = "part.block = 0 AND part.piece = 0"

_BYTES_PER_TASK = 32 * 2**20
_NAMES_PER_TASK = 10_000
_BYTES_PER_BATCH = 2**20
_SCAN_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SCAN_OPTIONS = {
    "format": "binaryFile",
    "schema": _SCAN_SCHEMA,
    "recursiveFileLookup": True,
}
_WRITERS_MARKS = re.compile(r"/(_SUCCESS|_temporary|\.[^/]*\.crc)\Z")


@dataclass(frozen=True)
class Inbox:
    """Reader for the files under a folder. Paths can override ``sheet`` and ``start_row``.

    ``only`` restricts the read to the given URIs, as returned by :func:`watch_folder`.
    ``labels`` lists extra ``name=value`` subfolders to expose as string columns. A text file larger
    than ``piece_bytes`` is scanned by multiple tasks instead of being loaded into one row.
    A ``condition`` is a SQL predicate on ``_metadata``; non-matching files are never opened.
    """

    spark: SparkSession
    folder: str
    sheet: str | int | None = None
    start_row: int = 1
    only: Sequence[str] | None = None
    labels: Sequence[str] = ()
    piece_bytes: int = 2**20

    @property
    def paths(self) -> list[str]:
        """Input paths to pass to a Spark reader."""
        return [str(self.folder)] if self.only is None else escape_glob_paths(self.only)

    @property
    def is_large(self) -> str:
        """SQL predicate for files that are large, or compressed and so potentially large."""
        return f"(_metadata.file_size > {self.piece_bytes} OR {IS_ARCHIVE})"

    def has_large_files(self) -> bool:
        """Return whether any file matches :attr:`is_large`."""
        return self._overview.has_large

    def listing(self, condition: str = "true") -> DataFrame:
        """List the ``uri`` and metadata of non-empty files without opening them."""
        return self._names(condition).withColumns(self.details())

    def contents(self, condition: str = "true") -> DataFrame:
        """Read each file that matches the condition into a single row."""
        return self.described(self._whole(condition))

    def pieces(self, condition: str = "true") -> DataFrame:
        """Read text files of any size as line-aligned chunks of about ``piece_bytes`` each.

        Rows have ``file_bytes``, ``uri``, ``modified`` and ``part``, the sort key within a file.
        A small file is one chunk. For a large file, the UTF-8 byte-order mark is stripped
        and the last chunk always ends in a line feed.
        """
        first_part_expr = "named_struct('block', 0L, 'piece', 0) AS part"
        small_df = self._whole(f"({condition}) AND NOT {self.is_large}").selectExpr(
            "*", first_part_expr
        )
        if not self.has_large_files():
            return small_df
        scan_df = self.spark.read.text(
            self.paths, lineSep="\n", recursiveFileLookup=True
        )
        lines_df = scan_df.filter(f"({condition}) AND {self.is_large}").selectExpr(
            *ORIGIN, "_metadata.file_block_start AS block", "binary(value) AS line"
        )
        chunks_df = chunk_lines(lines_df, self.piece_bytes)
        return small_df.union(
            chunks_df.selectExpr(*small_df.columns[:-1], "struct(block, piece) AS part")
        )

    def damaged_archives(self) -> DataFrame:
        """Return ``uri``, ``modified`` and ``problem`` for archives that cannot be decompressed.

        Spark would fail the whole scan on them or, if ignoring corrupt files, keep partial data.
        """
        if not self._overview.has_archives:
            return create_local_dataframe(
                self.spark, [], "uri string, modified timestamp, problem string"
            )
        file_name = self.details()["file_name"]
        checked_df = self._whole(IS_ARCHIVE).withColumn(
            "problem", check_archive_integrity("file_bytes", file_name)
        )
        corrupt_df = checked_df.filter("problem IS NOT NULL").drop("file_bytes")
        return checkpoint(corrupt_df.union(self._beyond_limit(IS_ARCHIVE)))

    def too_large(self, condition: str = "true") -> DataFrame:
        """List the oversized files that :meth:`contents` excludes, without opening them."""
        return self.rejected(self._beyond_limit(condition))

    def passed_over(self) -> DataFrame:
        """List the empty and hidden files that Spark's readers silently skip."""
        max_depth = self._overview.levels if self.only is None else 0
        hidden_rows = [
            (quote(hidden_path, safe="/:="), HIDDEN)
            for hidden_path in list_hidden_paths(
                self.spark, str(self.folder), max_depth
            )
            if not _WRITERS_MARKS.search(hidden_path)
        ]
        path = F.regexp_replace("uri", "^[^/]*/+", "").alias("path")
        scanned_df = self._names().select(path)
        empty_files_df = (
            list_input_files(self._scan)
            .select("uri", path)
            .join(scanned_df, "path", "anti")
        )
        skipped_df = create_local_dataframe(
            self.spark, hidden_rows, "uri string, problem string"
        ).union(empty_files_df.select("uri", F.lit(EMPTY)))
        return self.rejected(
            skipped_df.withColumn("modified", F.expr("timestamp(NULL)"))
        )

    def rejected(self, files_df: DataFrame) -> DataFrame:
        """Convert rows with ``uri``, ``modified`` and ``problem`` to rejected-file records."""
        return self.described(files_df).select(*FILE_KEY, *self.labels, "problem")

    def packed(self, scan_df: DataFrame) -> DataFrame:
        """Coalesce a scan of small files, since Spark assigns at most 32 files per task."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return scan_df.coalesce(
            max(parallelism, min(self._overview.most_bytes // _BYTES_PER_TASK, 2**30))
        )

    def described(self, files_df: DataFrame) -> DataFrame:
        """Replace ``uri`` and ``modified`` with the metadata columns derived from them."""
        return files_df.withColumns(self.details()).drop("uri", "modified")

    def details(self) -> dict[str, Column]:
        """Return the expressions that derive file metadata from ``uri`` and ``modified``."""
        return dict(self._details)

    @cached_property
    def _details(self) -> dict[str, Column]:
        id_prefix = extract_or_null("uri", r"/([0-9]{1,18})_[^/]*\z").cast("bigint")
        path_start_row = extract_or_null("uri", r"/start_row=([0-9]{1,9})/").cast("int")
        modified_utc = "timestampadd(MICROSECOND, unix_micros(modified), TIMESTAMP_NTZ '1970-01-01')"
        return {
            "file_id": F.coalesce(id_prefix, F.unix_millis("modified")),
            "file_name": _url_decode(
                extract_or_null("uri", r"/(?:[0-9]{1,18}_)?([^/]*)\z")
            ),
            "received_at": F.nvl(
                _extract_partition_value("received_at").try_cast("timestamp_ntz"),
                F.expr(modified_utc),
            ),
            "sheet": F.coalesce(
                empty_to_null(_extract_partition_value("sheet")),
                F.lit(self.sheet).cast("string"),
            ),
            "start_row": F.coalesce(path_start_row, F.lit(self.start_row)),
            **{name: _extract_partition_value(name) for name in self.labels},
        }

    @cached_property
    def _scan(self) -> DataFrame:
        limit_listing_parallelism(self.spark)
        return self.spark.read.load(self.paths, **_SCAN_OPTIONS)

    @cached_property
    def _overview(self) -> Row:
        """File count, upper bound on total bytes, search depth, and large/archive flags."""
        files_df = self._scan.selectExpr(
            "length",
            "size(split(path, '/')) AS depth",
            f"{self.is_large} AS is_large",
            f"{IS_ARCHIVE} AS is_archive",
        )
        agg_exprs = (
            "count(*) AS files",
            "nvl(count(*) * max(length), 0) AS most_bytes",
            "nvl(max(depth) - min(depth), 0) + 3 AS levels",
            "nvl(bool_or(is_large), false) AS has_large",
            "nvl(bool_or(is_archive), false) AS has_archives",
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        return files_df.coalesce(parallelism).selectExpr(*agg_exprs).first()

    def _names(self, condition: str = "true") -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        listing_df = self._scan.filter(condition).selectExpr(*ORIGIN)
        return listing_df.coalesce(
            max(parallelism, self._overview.files // _NAMES_PER_TASK)
        )

    def _whole(self, condition: str) -> DataFrame:
        limit_arrow_batch_size(self.spark)
        filtered_df = self._scan.filter(condition).filter(
            F.col("length") <= MOST_FILE_BYTES
        )
        return self.packed(filtered_df.selectExpr(*ORIGIN, "content AS file_bytes"))

    def _beyond_limit(self, condition: str) -> DataFrame:
        oversized_df = self._scan.filter(
            f"({condition}) AND _metadata.file_size > {MOST_FILE_BYTES}"
        )
        return oversized_df.selectExpr(*ORIGIN, f"'{TOO_LARGE}' AS problem")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default to 1 MB Arrow batches, since a Python worker holds many copies of its batch."""
    set_conf_if_unset(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BYTES_PER_BATCH
    )


def escape_glob_paths(uris: Iterable[str]) -> list[str]:
    """Convert URIs to escaped paths, since Spark's readers treat every path as a glob."""
    return [re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri)) for uri in uris]


def build_uri_filter(files_df: DataFrame) -> str:
    """Build a SQL predicate for these ``uri`` values, which the driver has already listed."""
    uri_literals = ", ".join(
        to_sql_literal(row.uri) for row in files_df.select("uri").collect()
    )
    return f"_metadata.file_path IN ({uri_literals})" if uri_literals else "false"


def watch_folder(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the ``uri`` of each file that arrives under a folder, without opening it."""
    limit_listing_parallelism(spark)
    stream_df = spark.readStream.load(
        folder, maxFilesPerTrigger=files_per_batch, **_SCAN_OPTIONS
    )
    return stream_df.selectExpr(*ORIGIN).select("uri")


def filter_files_by_kind(export_files: DataFrame, *kinds: str) -> DataFrame:
    """Filter ``export_files`` to the given kinds, repartitioning small scans for parallelism."""
    limit_arrow_batch_size(export_files.sparkSession)
    return repartition_small_scan(
        export_files.filter(F.col("kind").isin(*kinds)), "file_id"
    )


def has_extension(*extensions: str) -> Column:
    """Check whether ``file_name`` has one of the extensions, ignoring case."""
    return matches("file_name", rf"(?i)\.(?:{'|'.join(extensions)})\z")


def build_extension_filter(*extensions: str) -> str:
    """Build the equivalent of :func:`has_extension` as a SQL predicate for an :class:`Inbox`."""
    return f"_metadata.file_name RLIKE '(?i)[.]({'|'.join(extensions)})$'"


def _extract_partition_value(name: str) -> Column:
    """Extract a ``name=value`` partition value, URL-encoded in the path and again in the URI."""
    values = F.regexp_extract_all("uri", F.lit(f"/{name}=([^/]*)(?=/)"), 1)
    return _url_decode(_url_decode(F.try_element_at(values, F.lit(-1))))


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(replace_literal(text, "+", "%2B")), text)

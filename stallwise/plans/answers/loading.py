"""Incrementally load saved API responses into flat tables, tracking the status of every file.

``<target>/<kind>`` has one row per entry, and the manifest ``<target>/files`` one per readable
file. The manifest is written last, so a load can skip the files it lists without opening them.
After an interruption, the next load appends only the files missing from each table. Unreadable
files are retried on every load because they may have been fetched again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.json_values import json_at, json_text
from stallwise.functions.keys import UNIT_SEPARATOR, row_hash
from stallwise.functions.text import empty_to_null
from stallwise.operators.columns import named, with_computed_columns
from stallwise.operators.dedup import union_all
from stallwise.operators.evolution import build_evolved_columns, collect_column_names
from stallwise.operators.small import create_local_dataframe
from stallwise.sinks.commits import require_target
from stallwise.sinks.tables import AppendTable
from stallwise.sources.files import MOST_NAMED_FILES, Inbox, build_uri_filter
from stallwise.sources.responses import (
    METADATA_COLUMNS,
    ENTRY_PATHS,
    FAILURES,
    get_response_inbox,
    read_inbox_responses,
    explode_entries,
    parse_responses,
)
from stallwise.workspace import checkpoint

FILE_HASH = "file_md5"

# JSON keys that identify an entry, in priority order.
ENTRY_KEYS = ("record_id", "field_id", "id", "campaignId", "SKU", "sku")

_FILE_COLUMNS = f"""
    {FILE_HASH} string, response_id bigint, kind string, subject string, date_from date,
    date_to date, file_name string"""


@dataclass(frozen=True)
class ResponseStore:
    """Access to the tables that :func:`load_responses` maintains under a target path."""

    spark: SparkSession
    target: str

    def table(self, kind: str) -> AppendTable:
        """Return the table for ``kind``, with each entry as a variant ``entry`` and string columns.

        The schema evolves: each new JSON key adds a column, which is null for earlier rows.
        """
        return AppendTable(self.spark, f"{require_target(self.target)}/{kind}")

    def readable_files(self) -> DataFrame:
        """Return the loaded files, each with its ``entry_count``."""
        template = create_local_dataframe(
            self.spark, [], f"{_FILE_COLUMNS}, entry_count int"
        )
        return self.table("files").read(like=template)

    def unreadable_files(self) -> DataFrame:
        """Return the files that have failed every load so far, each with the failure ``reason``."""
        failures = self.table("files").notes(
            FAILURES, f"{_FILE_COLUMNS}, reason string"
        )
        unresolved = failures.join(self.readable_files(), FILE_HASH, "anti")
        return unresolved.groupBy(*failures.columns[:-1]).agg(
            F.max("reason").alias("reason")
        )

    def account(self) -> DataFrame:
        """Return an audit row per stored entry, and one with ``entry_no`` 0 per file without any.

        The ``outcome`` is loaded, no_entries or unreadable. Entry rows also include the entry's
        identifier and its number of non-null fields.
        """
        values = F.map_values(json_at("entry", as_type="map<string,string>"))
        audit_columns = named(
            outcome=F.lit("loaded"),
            entry_key=empty_to_null(json_text("entry", *ENTRY_KEYS)),
            filled_fields=F.coalesce(F.array_size(F.array_compact(values)), F.lit(0)),
        )
        template = create_local_dataframe(
            self.spark, [], "response_id bigint, entry_no int, entry variant"
        )
        entry_dfs = [
            self.table(k).read(like=template).withColumn("kind", F.lit(k))
            for k in ENTRY_PATHS
        ]
        rows = union_all(entry_dfs).select(
            "response_id", "entry_no", "kind", *audit_columns
        )
        files_by_outcome = {
            "no_entries": self.readable_files().filter("entry_count = 0"),
            "unreadable": self.unreadable_files(),
        }
        for outcome, files in files_by_outcome.items():
            file_rows = files.selectExpr(
                "response_id", "0 AS entry_no", "kind", f"'{outcome}' outcome"
            )
            rows = rows.unionByName(file_rows, allowMissingColumns=True)
        return rows


def load_responses(spark: SparkSession, source: str, target: str) -> ResponseStore:
    """Append the entries of new responses under ``source`` to the tables under ``target``."""
    store = ResponseStore(spark, target)
    inbox = get_response_inbox(spark, source)
    # Rebalance to avoid small files: each scan task reads few files but would write one per kind.
    responses = checkpoint(
        parse_responses(_find_new_responses(inbox, store).hint("rebalance"))
    )
    non_empty = responses.filter("array_size(items) > 0")
    id_ranges = non_empty.groupBy("kind").agg(
        *named(low=F.min("response_id"), high=F.max("response_id"))
    )
    for id_range in id_ranges.collect():
        _append_entries(
            non_empty.filter(F.col("kind") == id_range.kind),
            store.table(id_range.kind),
            id_range,
        )

    files = responses.select(
        FILE_HASH, "response_id", *METADATA_COLUMNS, "file_name", "reason", "items"
    )
    readable = files.filter("reason IS NULL").selectExpr(
        "* EXCEPT (reason, items)", "nvl(array_size(items), 0) AS entry_count"
    )
    failures = files.filter("reason IS NOT NULL").drop("items")
    store.table("files").append(readable, {FAILURES: failures})
    return store


def _file_hash(id_column: str) -> Column:
    """Build the deduplication key for a saved response, independent of its source directory."""
    date_columns = [F.col(name).try_cast("date") for name in ("date_from", "date_to")]
    return row_hash(
        [id_column, "kind", "subject", *date_columns, "file_name"], UNIT_SEPARATOR
    )


def _find_new_responses(inbox: Inbox, store: ResponseStore) -> DataFrame:
    def read_with_hash(condition: str = "true") -> DataFrame:
        return read_inbox_responses(inbox, condition).withColumn(
            FILE_HASH, _file_hash("response_id")
        )

    if not store.table("files").exists():
        return read_with_hash()
    loaded_hashes = store.readable_files().select(FILE_HASH)
    inbox_files = inbox.listing().withColumn(FILE_HASH, _file_hash("file_id"))
    pending_files = checkpoint(
        inbox_files.join(loaded_hashes, FILE_HASH, "anti").select("uri")
    )
    if pending_files.count() > MOST_NAMED_FILES:
        return read_with_hash().join(loaded_hashes, FILE_HASH, "anti")
    return read_with_hash(build_uri_filter(pending_files))


def _append_entries(answers: DataFrame, table: AppendTable, id_range: Row) -> None:
    """Append response entries, skipping responses already written by an interrupted load."""
    existing = table.read(like=answers.select(FILE_HASH, "response_id"))
    existing_in_range = existing.filter(
        F.col("response_id").between(id_range.low, id_range.high)
    )
    new_responses = answers.join(
        existing_in_range.select(FILE_HASH).distinct(), FILE_HASH, "anti"
    )
    metadata_columns = [FILE_HASH, "subject", "date_from", "date_to"]
    rows = with_computed_columns(
        explode_entries(new_responses, metadata_columns).withColumnRenamed(
            "row_no", "entry_no"
        ),
        fields=json_at("entry", as_type="map<string,string>"),
    )
    fixed_columns = ["response_id", "entry_no", *metadata_columns, "entry"]
    json_keys = collect_column_names(rows, F.map_keys("fields"))
    evolved_columns = build_evolved_columns(
        table.schema(), json_keys, fixed_columns, lambda key: F.col("fields")[key]
    )
    table.append(rows.select(*fixed_columns, *evolved_columns))

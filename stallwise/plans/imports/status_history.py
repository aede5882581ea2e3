"""Status history (SCD Type 2) of each order line, built from all exports that contain it.

Imports keep a line's first row, so a cancellation in a later export is skipped as a duplicate.
This module stores every row with a status as an observation in ``<target>/sightings`` and derives
``<target>/history`` from those. A line's hash includes its order day, so an update rewrites only
the day partitions with new observations. Affected partitions are recorded with both tables, so if
a run is interrupted between the two writes, the next run completes the pending work.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.dates import day_of
from stallwise.functions.text import is_filled, trimmed
from stallwise.operators.columns import require_columns
from stallwise.operators.evolution import drop_added_columns
from stallwise.operators.small import create_local_dataframe, collect_if_small
from stallwise.operators.versions import versions
from stallwise.plans.imports.layouts import ORDERS
from stallwise.plans.imports.parsing import ROW_HASH_COLUMN, parse_inbox
from stallwise.sinks.commits import require_target
from stallwise.sinks.tables import BY_DAY, AppendTable, SnapshotTable
from stallwise.sources.files import (
    FILE_KEY,
    MOST_NAMED_FILES,
    REJECTED,
    REJECTED_SCHEMA,
    Inbox,
)
from stallwise.workspace import checkpoint

_OBSERVATIONS_SCHEMA = f"""
    {ROW_HASH_COLUMN} string, order_day date, status string, seen_at timestamp_ntz, is_exported boolean,
    source_id bigint, file_name string, row_no bigint"""
_HISTORY_SCHEMA = f"""
    order_day date, {ROW_HASH_COLUMN} string, version_no int, status string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, sightings bigint"""

_APPLIED_FILES_TABLE = ("applied", "file_id bigint, file_name string")
_AFFECTED_PERIODS_TABLE = ("touched", "load string, period string")


@dataclass(frozen=True)
class StatusHistory:
    """Manages the status observation and history tables under ``target``."""

    spark: SparkSession
    target: str

    def read(self) -> DataFrame:
        """Return one row per line and version (consecutive observations of one trimmed status)."""
        return self._history().read(
            like=create_local_dataframe(self.spark, [], _HISTORY_SCHEMA)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected files and their errors."""
        return self._sightings().notes(REJECTED, REJECTED_SCHEMA)

    def start(self, order_lines: DataFrame) -> None:
        """Bootstrap observations from stored lines, timestamped by load time. Applied only once."""
        require_columns(order_lines, ["line_id", "loaded_at", "status"], "order_lines")
        # Record the bootstrap as an applied file with a null ID and an empty name.
        bootstrap_marker = create_local_dataframe(
            self.spark, [(None, "")], _APPLIED_FILES_TABLE[1]
        )
        if (
            self._sightings()
            .notes(*_APPLIED_FILES_TABLE)
            .intersect(bootstrap_marker)
            .isEmpty()
        ):
            hashed = drop_added_columns(order_lines).withColumn(
                ROW_HASH_COLUMN, ORDERS.row_hash()
            )
            observations = _to_observations(
                hashed, "loaded_at", "false", "line_id", "''", "0L"
            )
            self._add(observations, {_APPLIED_FILES_TABLE[0]: bootstrap_marker})
        self._catch_up()

    def update(self, inbox: Inbox) -> None:
        """Apply new order exports, timestamped by when each file was received.

        On timestamp ties, stored lines sort first, then files by ID, so the result does not depend
        on the order in which files are applied. Previously applied files are skipped.
        """
        applied_files = self._sightings().notes(*_APPLIED_FILES_TABLE)
        new_files = inbox.listing().join(applied_files, list(FILE_KEY), "anti")
        pending_files = collect_if_small(new_files.select("uri"), MOST_NAMED_FILES)
        if pending_files is None:
            parsed = parse_inbox(inbox, ORDERS).join(
                applied_files, list(FILE_KEY), "anti"
            )
        else:
            parsed = parse_inbox(
                replace(inbox, only=[file.uri for file in pending_files]), ORDERS
            )
        required_columns = [
            *FILE_KEY,
            "received_at",
            "problem",
            "row_no",
            "status",
            "processed_at",
            ROW_HASH_COLUMN,
        ]
        parsed = checkpoint(parsed.select(*required_columns))
        rejected = parsed.filter("problem IS NOT NULL").select(*FILE_KEY, "problem")
        notes = {
            REJECTED: rejected.union(inbox.passed_over()),
            _APPLIED_FILES_TABLE[0]: parsed.filter("problem IS NULL")
            .select(*FILE_KEY)
            .distinct(),
        }
        self._add(
            _to_observations(parsed, "received_at", "true", *FILE_KEY, "row_no"), notes
        )
        self._catch_up()

    def _add(self, observations: DataFrame, notes: dict[str, DataFrame]) -> None:
        observations_table = self._sightings()
        load_id = uuid.uuid4().hex
        affected_periods = [
            (load_id, period) for period in observations_table.periods_in(observations)
        ]
        periods_df = create_local_dataframe(
            self.spark, affected_periods, _AFFECTED_PERIODS_TABLE[1]
        ).coalesce(1)
        observations_table.append(
            observations, {**notes, _AFFECTED_PERIODS_TABLE[0]: periods_df}
        )

    def _catch_up(self) -> None:
        observations_table = self._sightings()
        history_table = self._history()
        pending = observations_table.notes(*_AFFECTED_PERIODS_TABLE).exceptAll(
            history_table.notes(*_AFFECTED_PERIODS_TABLE)
        )
        periods = {row.period for row in pending.select("period").distinct().collect()}
        if periods:
            observations = observations_table.read(
                periods,
                like=create_local_dataframe(self.spark, [], _OBSERVATIONS_SCHEMA),
            )
            tiebreakers = ["is_exported", "source_id", "file_name", "row_no"]
            status_versions = versions(
                observations,
                ["order_day", ROW_HASH_COLUMN],
                "status",
                "seen_at",
                tiebreakers,
            )
            history = status_versions.withColumnRenamed("row_count", "sightings")
            history_table.replace_periods(
                history, {_AFFECTED_PERIODS_TABLE[0]: pending}
            )

    def _sightings(self) -> AppendTable:
        path = f"{require_target(self.target)}/sightings"
        return AppendTable(self.spark, path, "order_day", BY_DAY)

    def _history(self) -> SnapshotTable:
        path = f"{require_target(self.target)}/history"
        return SnapshotTable(self.spark, path, "order_day", BY_DAY)


def _to_observations(df: DataFrame, *lineage_exprs: str) -> DataFrame:
    base_columns = [ROW_HASH_COLUMN, day_of(ORDERS.day_column), trimmed("status")]
    observations = df.filter(is_filled("status")).select(
        *base_columns, *map(F.expr, lineage_exprs)
    )
    return observations.toDF(
        *[column.split()[0] for column in _OBSERVATIONS_SCHEMA.split(",")]
    )

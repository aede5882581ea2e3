"""Append-only and snapshot Parquet tables with restart-safe writes.

Tables are partitioned by period (month or day), so a load reads and writes only the affected
partitions, regardless of how much history the table holds.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.errors import InputError
from stallwise.functions import ColumnOrName
from stallwise.functions.dates import format_iso_date
from stallwise.operators.columns import quoted
from stallwise.operators.dedup import first_per_key
from stallwise.operators.membership import (
    filter_by_bitmap,
    bitmap_bit_mask,
    bitmap_word_index,
    apply_bloom_filter,
)
from stallwise.operators.small import create_local_dataframe
from stallwise.sinks.commits import (
    SUCCESS_MARKER_OPTIONS,
    list_completed_commits,
    next_commit_folder,
    require_target,
)
from stallwise.workspace import create_marker_file, glob_paths

PARTITION_COLUMN = "stored_period"
UNDATED_PARTITION = "undated"

# Length of the yyyy-MM-dd prefix used as the partition value.
BY_MONTH = 7
BY_DAY = 10

_SNAPSHOT_MARKER = "_snapshots"


@dataclass(frozen=True)
class InsertCounts:
    """Row count metrics returned by :meth:`AppendTable.insert_if_absent`."""

    rows_read: int
    rows_after_filter: int
    unique_md5: int
    existing_in_db: int
    to_insert: int
    inserted: int

    @property
    def duplicates(self) -> int:
        """Number of rows skipped because their hash was already in the table or the batch."""
        return self.rows_after_filter - self.inserted


class PeriodTable:
    """Base class for append and snapshot tables. ``day`` is the optional date to partition by."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: ColumnOrName | None = None,
        grain: int = BY_MONTH,
    ):
        self.spark = spark
        self.path = require_target(path)
        self._day = day
        self._grain = grain

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self._newest_folder() is not None

    def schema(self) -> StructType:
        """Return the table schema from the latest commit, or an empty schema if there is none."""
        latest_path = self._newest_folder()
        return (
            self.spark.read.parquet(latest_path).schema if latest_path else StructType()
        )

    def periods_of(self, days: Iterable[date] | None) -> set[str] | None:
        """Map dates to partition values. ``None`` means all, in both the input and the result."""
        return (
            None if days is None else {day.isoformat()[: self._grain] for day in days}
        )

    def periods_in(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``; the date range bounds the result size."""
        return {row[0] for row in df.select(self._period()).distinct().collect()}

    def read(
        self, periods: Collection[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame.

        ``like`` supplies the read schema. If given, a missing table reads as empty instead of raising.
        """
        schema = self.schema() if like is None else like.schema
        if not schema:
            raise InputError(f"no table has been written at {self.path}")
        partitions = self._current(self._period_folders(periods))
        return self._scan([path for _, path in partitions], schema)

    def read_with_periods(self) -> DataFrame:
        """Read the current rows with the ``stored_period`` column, to allow partition pruning."""
        paths = [path for _, path in self._current(self._period_folders())]
        schema = self.schema().add(PARTITION_COLUMN, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("commit")

    def notes(self, name: str, schema: str) -> DataFrame:
        """Read the distinct rows of the sidecar dataset ``name`` across completed commits."""
        existing_paths = set(
            glob_paths(self.spark, f"{self.path}/commit=*/_notes/{name}")
        )
        candidate_paths = [
            f"{commit_path}/_notes/{name}"
            for commit_path in list_completed_commits(self.spark, self.path)
        ]
        return self._scan(
            [path for path in candidate_paths if path in existing_paths], schema
        ).distinct()

    def _scan(self, paths: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the paths. With none, return an empty relation so Spark can prune joins and unions."""
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it, to avoid one file per task per partition."""
        partitioned_df = df.withColumn(PARTITION_COLUMN, self._period())
        return (
            partitioned_df
            if self._day is None
            else partitioned_df.hint("rebalance", PARTITION_COLUMN)
        )

    def _write(
        self, partitioned_df: DataFrame, notes: Mapping[str, DataFrame] | None
    ) -> None:
        """Write the sidecar ``notes``, then the rows. The final marker commits both atomically."""
        commit_path = next_commit_folder(self.spark, self.path)
        for name, note_df in (notes or {}).items():
            note_df.write.parquet(f"{commit_path}/_notes/{name}")
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        writer = (
            partitioned_df.write.options(**SUCCESS_MARKER_OPTIONS)
            .mode("append")
            .partitionBy(PARTITION_COLUMN)
        )
        writer.parquet(commit_path, compression=codec)
        # An empty partitioned write produces no data file. One is needed to record the schema of a
        # new table, and to replace the contents of a table without a date column.
        written_partitions = glob_paths(
            self.spark, f"{commit_path}/{PARTITION_COLUMN}=*"
        )
        if not written_partitions and (self._day is None or not self.exists()):
            empty_df = self._scan([], partitioned_df.drop(PARTITION_COLUMN).schema)
            empty_df.write.parquet(
                f"{commit_path}/{PARTITION_COLUMN}={UNDATED_PARTITION}"
            )

    def _period(self) -> Column:
        if self._day is None:
            return F.lit(UNDATED_PARTITION)
        return F.coalesce(
            F.substring(format_iso_date(self._day), 1, self._grain),
            F.lit(UNDATED_PARTITION),
        )

    def _newest_folder(self) -> str | None:
        for commit_path in reversed(list_completed_commits(self.spark, self.path)):
            if partition_paths := glob_paths(
                self.spark, f"{commit_path}/{PARTITION_COLUMN}=*"
            ):
                return partition_paths[-1]
        return None

    def _period_folders(
        self, periods: Collection[str] | None = None
    ) -> list[tuple[str, str]]:
        """List committed ``(period, path)`` pairs for ``periods`` (default: all), in commit order."""
        completed_commits = set(list_completed_commits(self.spark, self.path))
        period_glob = "*" if periods is None else f"{{{','.join(periods)}}}"
        paths = glob_paths(
            self.spark, f"{self.path}/commit=*/{PARTITION_COLUMN}={period_glob}"
        )
        return [
            (p.rpartition("=")[2], p)
            for p in paths
            if p.rpartition("/")[0] in completed_commits
        ]

    def _current(self, partitions: list[tuple[str, str]]) -> list[tuple[str, str]]:
        return partitions


class AppendTable(PeriodTable):
    """An append-only table whose rows are immutable once written."""

    def append(
        self, df: DataFrame, notes: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Append the rows atomically, without deduplication."""
        self._write(self._placed(df), notes)

    def insert_if_absent(
        self,
        df: DataFrame,
        hash_column: str,
        order: Sequence[ColumnOrName] | None,
        periods: Collection[str] | None = None,
        columns: Sequence[ColumnOrName] | None = None,
        serial: str | None = None,
        notes: Mapping[str, DataFrame] | None = None,
        screen: bool = False,
        place: str | None = None,
    ) -> InsertCounts:
        """Insert the first row, by ``order``, for each hash not already in the table.

        Rows with a null hash are counted as read and otherwise ignored. Pass ``order=None`` only if
        the input hashes are unique; this skips deduplication and saves a shuffle. If the hash
        includes the row's date, pass the batch's ``periods`` to limit the lookup to those partitions.
        ``columns`` selects the columns to write (default: all). ``serial`` names a leading surrogate
        key column whose new IDs exceed all existing ones. ``screen`` applies a Bloom filter to the
        existing hashes at scan time, so the shuffle scales with the batch rather than the table; use
        it when the input is cheap to read twice. Metrics are collected during the write and need no
        extra pass.

        For wide rows in columnar storage, ``place`` names a stored column of unique, mostly
        consecutive row numbers. Deduplication then uses only the hashes and row numbers, and only
        the rows to insert are shuffled in full, once.
        """
        quoted_hash = quoted(hash_column)
        existing_df = self.read(periods, like=df.select(quoted_hash))
        lookup_df = (
            apply_bloom_filter(existing_df, df, hash_column) if screen else existing_df
        ).distinct()
        if order is None:
            deduped_df = df.withColumn("_copies", F.lit(1))
        elif place is None:
            deduped_df = first_per_key(df, [hash_column], order, _copies=F.count("*"))
        else:
            first_position = F.min_by(quoted(place), F.struct(*order)).alias(place)
            deduped_df = df.groupBy(quoted_hash).agg(
                first_position, F.expr("count(*) AS _copies")
            )
            # Both sides are already shuffled on the join key; a broadcast would only add driver load.
            lookup_df = lookup_df.hint("merge")
        joined_df = deduped_df.join(
            lookup_df.withColumn("_stored", F.lit(True)), hash_column, "left"
        )
        is_new = f"{quoted_hash} IS NOT NULL AND _stored IS NULL"
        metrics = [
            F.expr("sum(_copies) AS rows_read"),
            F.expr(f"sum(IF({quoted_hash} IS NULL, 0, _copies)) AS rows_after_filter"),
            F.expr(f"count({quoted_hash}) AS unique_md5"),
            F.expr("count(_stored) AS existing_in_db"),
            F.expr(f"sum(IF({is_new}, _copies, 0)) AS to_insert"),
            F.expr(f"sum(IF({is_new}, 1, 0)) AS inserted"),
        ]
        id_columns = [self._new_ids(serial)] if serial else []
        data_columns = [
            quoted(column) if isinstance(column, str) else column
            for column in columns or df.columns
        ]
        output_columns = [*id_columns, *data_columns, PARTITION_COLUMN]
        if place is None:
            observation = Observation()
            observed_df = self._placed(joined_df).observe(observation, *metrics)
            self._write(observed_df.filter(is_new).select(*output_columns), notes)
            counts = observation.get
        else:
            new_row_bits = F.bit_or(
                F.when(F.expr(is_new), bitmap_bit_mask(place))
            ).alias("bits")
            word_stats_df = (
                joined_df.groupBy(bitmap_word_index(place).alias("word"))
                .agg(new_row_bits, *metrics)
                .persist()
            )
            try:
                bitmap_df = word_stats_df.select("word", "bits").dropna()
                new_rows_df = filter_by_bitmap(df, place, bitmap_df, df.count() // 64)
                self._write(self._placed(new_rows_df).select(*output_columns), notes)
                counts = (
                    word_stats_df.agg(
                        *[F.sum(name).alias(name) for name in word_stats_df.columns[2:]]
                    )
                    .first()
                    .asDict()
                )
            finally:
                word_stats_df.unpersist()
        return InsertCounts(**{name: value or 0 for name, value in counts.items()})

    def _new_ids(self, serial: str) -> Column:
        """Generate new IDs. They increase across commits, so the last non-empty one has the maximum."""
        max_id = 0
        for commit_path in reversed(list_completed_commits(self.spark, self.path)):
            ids_df = self.spark.read.schema(f"{quoted(serial)} bigint").parquet(
                commit_path
            )
            if max_id := ids_df.agg(F.max(quoted(serial))).first()[0]:
                break
        return (F.monotonically_increasing_id() + (max_id or 0) + 1).alias(serial)


class SnapshotTable(PeriodTable):
    """A table in which each partition is read from the latest commit that contains it."""

    def read_touched(
        self, df: DataFrame, dates_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the existing rows of the partitions affected by ``df``, using the schema of ``df``.

        ``dates_df`` is an optional DataFrame with the same dates that is cheaper to evaluate.
        """
        period_source_df = df if dates_df is None else dates_df
        return self.read(
            self.periods_in(period_source_df) if self.exists() else None, like=df
        )

    def replace_periods(
        self, df: DataFrame, notes: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Atomically replace the contents of every partition present in ``df``."""
        create_marker_file(self.spark, f"{self.path}/{_SNAPSHOT_MARKER}")
        self._write(self._placed(df), notes)

    def superseded(self) -> list[str]:
        """List partition directories that new readers no longer use, for a retention job to delete."""
        partitions = self._period_folders()
        return sorted(
            path for _, path in set(partitions) - set(self._current(partitions))
        )

    def _current(self, partitions: list[tuple[str, str]]) -> list[tuple[str, str]]:
        return sorted(dict(partitions).items(), key=lambda partition: partition[1])


def open_table(spark: SparkSession, path: str) -> PeriodTable:
    """Open a table for reading, detecting whether it was written as a snapshot or append table."""
    is_snapshot = glob_paths(spark, f"{require_target(path)}/{_SNAPSHOT_MARKER}")
    return (SnapshotTable if is_snapshot else AppendTable)(spark, path)


def prune_partitions(df: DataFrame, days: Collection[date] | None) -> DataFrame:
    """Keep the partitions covering ``days``; a no-op if it is ``None`` or ``stored_period`` is absent."""
    if days is None or PARTITION_COLUMN not in df.columns:
        return df
    period_literals = sorted(
        {f"'{str(day)[:grain]}'" for day in days for grain in (BY_MONTH, BY_DAY)}
    )
    return df.filter(
        f"{PARTITION_COLUMN} IN ({', '.join(period_literals or ['NULL'])})"
    )

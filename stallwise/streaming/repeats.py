"""Stateful stream deduplication that detects recent duplicates without dropping late rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators.columns import quoted
from stallwise.operators.membership import PLACE
from stallwise.workspace import create_marker_file, glob_paths, checkpoint_to_parquet

# A row reappears in exports for about this long. Later duplicates need a target table lookup.
DEFAULT_STATE_RETENTION = timedelta(days=21)

_EVENT_TIME_COLUMN = "_event_time"
_IS_FIRST_COLUMN = "_is_first"


@dataclass(frozen=True)
class DeduplicationBatch:
    """All ``rows`` of a batch, plus the candidates (``in_doubt``) not known to be duplicates."""

    rows: DataFrame
    in_doubt: DataFrame


@dataclass(frozen=True)
class StreamDeduplicator:
    """Deduplicate a stream on ``keys`` within a ``memory`` retention window on ``time_column``.

    Spark evicts a key once event time has advanced by ``memory``, which keeps the state bounded,
    but it also drops rows older than the watermark. Late rows therefore bypass deduplication and
    remain insert candidates, along with the first row of each key. Callers must still check the
    candidates against the target table before writing them. ``progress`` is the stream's
    checkpoint root folder.
    """

    keys: Sequence[str]
    time_column: str
    progress: str
    memory: timedelta = DEFAULT_STATE_RETENTION

    def watch(self, stream_df: DataFrame) -> DataFrame:
        """Union the deduplicated and full streams for :meth:`sort_out` or :meth:`only_in_doubt`."""
        epoch_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {self.time_column})"
        events_df = stream_df.withColumn(
            _EVENT_TIME_COLUMN, F.expr(f"timestamp_micros(nvl({epoch_micros}, 0))")
        )
        watermarked_df = events_df.withWatermark(
            _EVENT_TIME_COLUMN, f"{int(self.memory.total_seconds())} seconds"
        )
        deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(list(self.keys))
        passthrough_df = events_df.withColumn(_IS_FIRST_COLUMN, F.lit(False))
        return deduplicated_df.withColumn(_IS_FIRST_COLUMN, F.lit(True)).union(
            passthrough_df
        )

    def sort_out(self, batch_df: DataFrame) -> DeduplicationBatch:
        """Materialize a batch and return all of its rows along with the insert candidates."""
        materialized_df = checkpoint_to_parquet(batch_df)
        is_candidate = self._is_in_doubt(batch_df.sparkSession)
        self._move_clock(materialized_df)
        subsets = (
            materialized_df.filter(~F.col(_IS_FIRST_COLUMN)),
            materialized_df.filter(is_candidate),
        )
        return DeduplicationBatch(
            *(df.drop(_EVENT_TIME_COLUMN, _IS_FIRST_COLUMN) for df in subsets)
        )

    def only_in_doubt(self, batch_df: DataFrame) -> DataFrame:
        """Return a batch's insert candidates, with a row ID in the ``PLACE`` column.

        For all other rows, the event time is materialized without the payload.
        """
        payload = F.struct(
            *map(quoted, batch_df.drop(_EVENT_TIME_COLUMN, _IS_FIRST_COLUMN).columns)
        )
        candidate_row = F.when(self._is_in_doubt(batch_df.sparkSession), payload).alias(
            "row"
        )
        projected_df = batch_df.select(
            _EVENT_TIME_COLUMN,
            candidate_row,
            F.monotonically_increasing_id().alias(PLACE),
        )
        materialized_df = checkpoint_to_parquet(
            projected_df.withColumn("is_kept", F.isnotnull("row"))
        )
        self._move_clock(materialized_df)
        return materialized_df.filter("is_kept").select("row.*", PLACE)

    def _is_in_doubt(self, spark: SparkSession) -> Column:
        """Build the predicate that selects insert candidates.

        Spark does not expose the watermark to a batch, so this uses an upper bound in seconds.
        """
        watermark = max(self._clock(spark) - int(self.memory.total_seconds()), 0)
        # Keep every late row, plus the newer rows that passed Spark's deduplication.
        return F.col(_IS_FIRST_COLUMN) != (
            F.unix_seconds(_EVENT_TIME_COLUMN) <= watermark
        )

    def _clock(self, spark: SparkSession) -> int:
        marker_paths = glob_paths(spark, f"{self.progress}/clock/[0-9]*")
        return max((int(path.rpartition("/")[2]) for path in marker_paths), default=0)

    def _move_clock(self, batch_df: DataFrame) -> None:
        """Persist the max event time before Spark commits the batch, so it never lags Spark's.

        It is ahead of Spark's when a batch is replayed, which only produces more candidates.
        """
        max_event_time = (
            batch_df.agg(F.max(F.unix_seconds(_EVENT_TIME_COLUMN))).first()[0] or 0
        )
        if max_event_time > self._clock(batch_df.sparkSession):
            create_marker_file(
                batch_df.sparkSession, f"{self.progress}/clock/{max_event_time}"
            )

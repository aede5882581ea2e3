"""Source, trigger and checkpoint configuration for streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stallwise.sinks.commits import require_target
from stallwise.sources.tables import SCHEMAS
from stallwise.workspace import create_marker_file, glob_paths, scratch_space

# State grows with the number of days and products, so it must stay off the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's checkpoint root folder (``progress``), trigger and batch size.

    With an ``interval`` such as ``"5 minutes"``, the job runs until stopped. Without one, it
    processes the available data and exits, which suits scheduled runs. Each state partition writes
    files in every batch; ``state_partitions`` defaults to the session's shuffle partition count
    and cannot change after the first run.
    """

    progress: str
    interval: str | None = None
    files_per_batch: int = 10_000
    state_partitions: int | None = None

    def watch_table(self, spark: SparkSession, folder: str, table: str) -> DataFrame:
        """Stream Parquet files from a folder using the declared schema of ``table``."""
        reader = spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(folder)

    def identity(self, spark: SparkSession) -> str:
        """Return an ID that is stable for the checkpoint's lifetime, however its path is written."""
        folder = f"{require_target(self.progress)}/identity"
        if not glob_paths(spark, f"{folder}/[0-9a-f]*"):
            create_marker_file(spark, f"{folder}/{uuid.uuid4().hex}")
        return glob_paths(spark, f"{folder}/[0-9a-f]*")[0].rpartition("/")[2]

    def each_batch(
        self,
        stream_df: DataFrame,
        load_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query and pass each micro-batch to ``load_batch``, which must be idempotent."""
        return self.each_numbered_batch(
            stream_df, lambda batch_df, _: load_batch(batch_df), mode
        )

    def each_numbered_batch(
        self,
        stream_df: DataFrame,
        load_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Like :meth:`each_batch`, but also pass the batch ID, which is unchanged on replay."""

        def load_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(batch_df.sparkSession):
                load_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(load_with_cleanup)
        return self._start(stream_df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{require_target(self.progress)}/stream"
        # None of these jobs emit rows based on elapsed time alone, so skip no-data micro-batches.
        settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **_ROCKSDB_STATE_CONF,
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _temporary_conf(spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration.

    A streaming query copies the configuration at startup, so the overrides apply only to it.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

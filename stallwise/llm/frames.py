"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.errors import MissingColumnsError
from stallwise.llm.arrays import slices_by_cost, run_offsets
from stallwise.operators.small import create_local_dataframe
from stallwise.workspace import checkpoint

Columns = Mapping[str, Any]

# Ids may be null or duplicated, so documents are identified by a composite key of id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_CHECKPOINT_BYTES_PER_TASK = 8 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text_hash``, ``text`` and the given named expressions."""
    if missing := [name for name in ("doc_id", "text") if name not in docs.columns]:
        raise MissingColumnsError("the documents", missing)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def filter_by_document_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Filter documents by a ``semi`` or ``anti`` join to operator results on the document key."""
    keys = results.select(*(F.col(name).alias(name) for name in DOCUMENT_KEY))
    same_text = F.xxhash64(text_or_empty()) == keys["text_hash"]
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & same_text, how)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to values."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, output_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices that each cover at most ``max_bytes`` of text, or a single oversized text."""
    return slices_by_cost(pc.binary_length(texts).to_numpy(), max_bytes)


def pieces(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size to limit the size of the arrays that a task allocates."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def single_row_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per row, for tables that pack many documents into each row."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1)


def release_memory() -> None:
    """Release unused memory to the OS, so a reused Python worker does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each job's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_and_cleanup(df: DataFrame, least_tasks: int | None = None) -> DataFrame:
    """Checkpoint a DataFrame and delete its shuffle files so they do not accumulate on disk.

    A small result is coalesced to one partition per core, or to ``least_tasks`` if given.
    """
    spark = df.sparkSession
    with freeing_shuffles(spark):
        checkpointed_df = checkpoint(df.select("*"))
    fs, path = _checkpoint_folder(checkpointed_df)
    partitions_by_size = (
        fs.getContentSummary(path).getLength() // _CHECKPOINT_BYTES_PER_TASK
    )
    return checkpointed_df.coalesce(
        max(partitions_by_size, least_tasks or spark.sparkContext.defaultParallelism)
    )


def discard(checkpointed_df: DataFrame) -> None:
    """Delete the files of a :func:`checkpoint_and_cleanup` result. It must not be read again."""
    fs, path = _checkpoint_folder(checkpointed_df)
    fs.delete(path, True)


def _checkpoint_folder(checkpointed_df: DataFrame) -> tuple[JavaObject, JavaObject]:
    spark = checkpointed_df.sparkSession
    rdd = checkpointed_df._jdf.queryExecution().analyzed().collectLeaves().head().rdd()
    path = spark._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile().get())
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def partition_offsets(
    df: DataFrame, partition_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return one row per partition id, with the sum of ``value_col`` over all lower ids."""
    totals = sorted(df.groupBy(partition_col).agg(F.sum(value_col)).collect())
    offsets = accumulate((total for _, total in totals), initial=0)
    rows = [
        (partition_id, offset) for (partition_id, _), offset in zip(totals, offsets)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, f"{partition_col} int, {output_col} long"
    )


def with_prefix_sum(
    df: DataFrame, sort_keys: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` without moving all rows to one partition.

    Each range partition is summed locally; only the partition totals are collected to the driver.
    """
    sorted_df = df.orderBy(*sort_keys).withColumn("_range", F.spark_partition_id())

    def add_local_prefix_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        running_total = 0
        for batch in batches:
            sums = run_offsets(batch[value_col].to_numpy()) + running_total
            running_total = sums[-1]
            yield dict(zip(batch.column_names, batch.columns)) | {output_col: sums[:-1]}

    local_sums = checkpoint_and_cleanup(
        map_batches(
            sorted_df,
            add_local_prefix_sum,
            f"{sorted_df.schema.toDDL()}, {output_col} long",
        )
    )
    offsets = F.broadcast(
        partition_offsets(local_sums, "_range", value_col, "_range_start")
    )
    global_sums = local_sums.join(offsets, "_range").withColumn(
        output_col, F.col(output_col) + F.col("_range_start")
    )
    return global_sums.drop("_range", "_range_start")

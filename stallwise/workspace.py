"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stallwise.errors import InputError

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Parquet files are split across tasks by row group, and a writer buffers one group in memory.
_ROW_GROUP_BYTES = 16 * 2**20

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise InputError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stallwise-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and return the checkpointed DataFrame."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> None:
    """Run independent jobs concurrently to keep cores busy during planning and file listing.

    Failures are raised only after all jobs finish, so a restart cannot race with an active writer.
    """

    def run_job(job: Callable[[], object]) -> None:
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        job()

    _ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), job) for job in jobs
        ]
    for future in futures:
        future.result()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a :func:`new_folder_path` that the enclosing :func:`scratch_space`, if any, deletes."""
    folder = new_folder_path(spark, "scratch")
    _scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created within this context."""
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_folders):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_scratch(df: DataFrame, rows_per_group: int | None = None) -> str:
    """Write Parquet to a scratch folder and return its path. Large rows need small row groups."""
    folder = new_scratch_folder(df.sparkSession)
    options = {"parquet.block.size": _ROW_GROUP_BYTES}
    if rows_per_group:
        options["parquet.block.row.count.limit"] = rows_per_group
    df.write.options(**options).parquet(folder, compression="zstd")
    return folder


def checkpoint_to_parquet(
    df: DataFrame, rows_per_group: int | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but use compressed, columnar Parquet for large DataFrames."""
    folder = write_scratch(df, rows_per_group)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a ``uri`` column without copying the list out of the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toList()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any Hadoop-compatible file system."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if not statuses:
        return []
    paths = spark._jvm.scala.Predef.genericWrapArray(
        hadoop.FileUtil.stat2Paths(statuses)
    )
    return sorted(paths.mkString("\0").split("\0"))


def list_hidden_paths(spark: SparkSession, folder: str, max_depth: int) -> list[str]:
    """List paths whose names start with ``_`` or ``.``, up to ``max_depth`` levels under a folder.

    Each glob matches one level and re-lists all levels above it, so locally mounted folders are
    walked directly instead.
    """

    def walk(parent: str, depth: int) -> Iterator[str]:
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            parent
        ) as entries:
            for entry in entries:
                if entry.name.startswith(("_", ".")):
                    yield f"file:{entry.path}"
                if depth < max_depth and entry.is_dir():
                    yield from walk(entry.path, depth + 1)

    roots = glob_paths(spark, folder) if max_depth else []
    if all(root.startswith("file:") for root in roots):
        return [path for root in roots for path in walk(root.removeprefix("file:"), 1)]
    patterns = (f"{folder}{'/*' * level}/[_.]*" for level in range(max_depth))
    return [path for pattern in patterns for path in glob_paths(spark, pattern)]


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path)
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))

"""Repartitioning to parallelize expensive per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row work.

    A compressed table of files or responses often fits in one Parquet row group, which only one
    task can read. A scan that already has more partitions than cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )

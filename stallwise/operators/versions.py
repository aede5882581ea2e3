"""SCD Type 2 history: each run of consecutive rows with the same value becomes one version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.operators.columns import named
from stallwise.operators.joins import join_null_safe
from stallwise.workspace import checkpoint

# Each task sorts its rows several times, so the partition count scales with the row count.
ROWS_PER_SLICE = 250_000


def versions(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    time_column: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return ``version_no``, the value, ``valid_from``, ``valid_to`` and ``row_count`` per key and run.

    Each key's rows are ordered by ``time_column``, then by ``tiebreakers``. Reverting to an earlier
    value starts a new version. ``valid_to`` is the next version's start, or null for the latest.

    To avoid skew from hot keys, rows are range-partitioned by key and sort order. Runs are detected
    within each partition, and only the first and last values are compared across partitions. The
    input is counted and sampled first, so it should be cheap to recompute.
    """
    order_by = [time_column, *tiebreakers]
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_SLICE
    )
    partitioned_df = df.select(*keys, value_column, *order_by).repartitionByRange(
        num_partitions, *keys, *order_by
    )
    partition_keys = [*keys, "_slice"]
    run_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    is_change = ~F.equal_null(
        F.struct(value_column), F.lag(F.struct(value_column)).over(run_window)
    )
    runs_df = checkpoint(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
        .repartition(num_partitions, *partition_keys)
        .withColumn("_is_change", is_change)
        .withColumn("_run", F.count_if("_is_change").over(run_window))
        .groupBy(*partition_keys, "_run", value_column)
        .agg(*named(valid_from=F.min(time_column), row_count=F.count("*")))
    )

    # Only the first and last keys of a range partition can span multiple partitions.
    key_struct = F.struct(*keys)
    boundary_keys_df = runs_df.groupBy("_slice").agg(
        F.array(F.min(key_struct), F.max(key_struct)).alias("_outer")
    )
    boundary_runs_df = runs_df.join(F.broadcast(boundary_keys_df), "_slice").filter(
        F.array_contains("_outer", key_struct)
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_aggs = named(
        _runs=F.max("_run"),
        _first=F.min_by(F.struct(value_column), "_run"),
        _last=F.max_by(F.struct(value_column), "_run"),
    )
    continues_run = F.equal_null("_first", F.lag("_last").over(key_window)).cast("int")
    offsets_df = (
        boundary_runs_df.groupBy(*partition_keys)
        .agg(*boundary_aggs)
        .withColumn("_new_runs", F.col("_runs") - continues_run)
        .select(
            *partition_keys,
            (F.sum("_new_runs").over(key_window) - F.col("_runs")).alias("_shift"),
        )
        .filter("_shift <> 0")
    )

    # Each run emits a second row that supplies valid_to for the previous version.
    version_no_sql = "int(_run + nvl(_shift, 0))"
    stacked_df = join_null_safe(
        runs_df, F.broadcast(offsets_df), partition_keys
    ).selectExpr(
        *keys,
        f"""stack(2, {version_no_sql}, {value_column}, valid_from, NULL, row_count,
                     {version_no_sql} - 1, NULL, NULL, valid_from, 0L)
            AS (version_no, {value_column}, valid_from, valid_to, row_count)""",
    )
    version_aggs = [
        F.min(name).alias(name) for name in (value_column, "valid_from", "valid_to")
    ]
    version_keys = [*keys, "version_no"]
    grouped = (
        stacked_df.filter("version_no > 0")
        .repartition(num_partitions, *version_keys)
        .groupBy(*version_keys)
    )
    return grouped.agg(*version_aggs, F.sum("row_count").alias("row_count"))

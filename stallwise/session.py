"""Spark session setup. The defaults are performance tuning only; no job depends on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A small shuffle often fans out to many days or regions downstream, so preserve parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column method costs milliseconds per call.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # By default, Spark launches one task per path when listing many small directories or files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # One daily close generates several hundred classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # ICU case mappings take seconds to initialize in each JVM, blocking all its tasks. Java's
    # built-in mappings lack the newest Unicode letters and depend on the JVM locale, so re-enable
    # this for Turkish, Azeri or Lithuanian locales.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    app_name: str = "stallwise",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: int | str) -> None:
    """Override a Spark default in a running session, unless the key was set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap listing parallelism so each task lists many paths, even in externally created sessions."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    set_conf_if_unset(
        spark,
        key,
        max(int(DEFAULT_SPARK_CONF[key]), spark.sparkContext.defaultParallelism),
    )

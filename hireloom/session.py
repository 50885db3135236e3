"""Spark session setup and the configuration settings used by the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_GROUP_ROWS_SETTING = "spark.hireloom.hotGroupRows"
TASK_ROWS_SETTING = "spark.hireloom.taskRows"
BLOOM_FILTER_KEYS_SETTING = "spark.hireloom.sieveKeys"
PARTITION_BYTES_SETTING = "spark.hireloom.partitionBytes"

# Without this, adaptive query execution skips skew join optimization if it needs an extra shuffle.
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_RECOMMENDED_SETTINGS = {
    _FORCE_SKEW_JOIN_SETTING: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("hireloom")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization, unless the session already sets the option explicitly."""
    if spark.conf.get(_FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_SETTING, "true")


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which an ordered group is split across tasks.

    Does not affect results.
    """
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, "20000"))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may hold in memory. Does not affect results."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "200000"))


def sieve_keys(spark: SparkSession) -> int:
    """Return the number of keys per broadcast Bloom filter. Does not affect results."""
    return int(spark.conf.get(BLOOM_FILTER_KEYS_SETTING, "4000000"))


def get_partition_bytes(spark: SparkSession) -> int:
    """Return the partition size in bytes for streaming key lookups. Does not affect results."""
    return int(spark.conf.get(PARTITION_BYTES_SETTING, str(16 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()

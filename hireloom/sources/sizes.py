"""DataFrame size estimation, on disk and in memory."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import coalesce_zero
from hireloom.session import get_broadcast_threshold

_CELL_BYTES = 16
# Footers are read sequentially, so a Spark job is faster above this many files.
_MAX_FOOTERS = 16


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of the on-disk size, without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast the DataFrame, without triggering a job."""
    return estimate_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def is_file_scan(df: DataFrame) -> bool:
    """Return whether the DataFrame is a plain file scan, for which `estimate_bytes` is exact."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def fits_broadcast(df: DataFrame, *columns: str) -> bool:
    """Return whether the columns (all by default) fit the broadcast threshold when uncompressed."""
    threshold = get_broadcast_threshold(df.sparkSession)
    selected_df = df.select(*columns) if columns else df
    return (
        estimate_bytes(selected_df) <= threshold
        and measure_uncompressed_bytes(df, selected_df.columns) <= threshold
    )


def measure_uncompressed_bytes(df: DataFrame, columns: Sequence[str]) -> int:
    """Return the uncompressed size of primitive columns, counting each string at its full length.

    Recent Parquet writers record this in the footer, so a few such files need no Spark job. Any
    other input is scanned by a single task, and should be known to be small on disk.
    """
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in columns
    ]
    fixed_row_bytes = _CELL_BYTES * len(columns)
    size_from_footers = _read_size_from_footers(df, string_columns, fixed_row_bytes)
    if size_from_footers is not None:
        return size_from_footers
    row_bytes = sum(
        (coalesce_zero(F.octet_length(name)) for name in string_columns),
        F.lit(fixed_row_bytes).cast("long"),
    )
    return df.coalesce(1).agg(coalesce_zero(F.sum(row_bytes))).first()[0]


def _read_size_from_footers(
    df: DataFrame, string_columns: list[str], fixed_row_bytes: int
) -> int | None:
    """Return the uncompressed size from Parquet footers, or None if they cannot provide all of it."""
    paths = df.inputFiles() if is_file_scan(df) else []
    if not 0 < len(paths) <= _MAX_FOOTERS or not all(
        path.endswith(".parquet") for path in paths
    ):
        return None
    total_bytes = 0
    for path in paths:
        for row_group in _read_row_groups(df.sparkSession, path):
            chunks = {
                chunk.getPath().toDotString(): chunk
                for chunk in _to_python_list(row_group.getColumns())
            }
            sizes = [
                _get_unencoded_bytes(chunks[name]) if name in chunks else None
                for name in string_columns
            ]
            if None in sizes:
                return None
            total_bytes += fixed_row_bytes * row_group.getRowCount() + sum(sizes)
    return total_bytes


def _read_row_groups(spark: SparkSession, uri: str) -> list[JavaObject]:
    def get_java_class(name: str):
        return getattr(spark._jvm, name)

    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = get_java_class("org.apache.hadoop.fs.Path")(
        get_java_class("java.net.URI")(uri)
    )
    input_file = get_java_class(
        "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    options = (
        get_java_class("org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf, path)
        .build()
    )
    reader = get_java_class("org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file, options
    )
    with closing(reader):
        return _to_python_list(reader.getRowGroups())


def _get_unencoded_bytes(chunk: JavaObject) -> int | None:
    """Return the unencoded size of a column chunk, or None if it is unknown.

    A missing statistic reads as 0, so 0 is trusted only for an all-null chunk.
    """
    size_stats = chunk.getSizeStatistics()
    if size_stats is not None and (
        size := size_stats.getUnencodedByteArrayDataBytes().orElse(0)
    ):
        return size
    return 0 if chunk.getStatistics().getNumNulls() == chunk.getValueCount() else None


def _to_python_list(java_list: JavaObject) -> list[JavaObject]:
    """Copy a Java list by index, since Py4J iteration ends on a slow-to-fetch Java exception."""
    return [java_list.get(index) for index in range(java_list.size())]

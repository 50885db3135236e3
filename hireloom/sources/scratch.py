"""Intermediate tables, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from itertools import chain
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from hireloom.sources.files import TempFolder, default_work_folder

_Arguments = ParamSpec("_Arguments")

_scope: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one on the default file system.

    A cluster whose default file system is each machine's own disk must name the folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    default_dir = default_work_folder(spark)
    if default_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return default_dir


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives the optimizer an accurate size for choosing join
    strategies. The table is deleted when the enclosing `scratch_scope` exits, or at application
    exit if there is none.
    """
    return _write([df], _scope.get(), partition_by)


def materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Append DataFrames to one scratch table sequentially, so their broadcasts never overlap."""
    return _write(dfs, _scope.get())


def materialized(
    build: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            return _write([build(*args, **kwargs)], outer_scope)

    return wrapper


def _write(
    dfs: Iterable[DataFrame],
    scope: list[TempFolder] | None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    dfs = iter(dfs)
    first_df = next(dfs)
    spark = first_df.sparkSession
    folder = TempFolder(spark, get_scratch_root(spark), "scratch")
    try:
        for df in chain([first_df], dfs):
            df.write.parquet(
                folder.path, mode="append", partitionBy=list(partition_by) or None
            )
    finally:
        if scope is None:
            folder.remove_at_exit()
        else:
            scope.append(folder)
    return spark.read.schema(first_df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the intermediate tables written inside the block and delete them on exit."""
    folders: list[TempFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()

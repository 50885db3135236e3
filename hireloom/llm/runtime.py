"""Runtime support for the corpus operators: code distribution and memory and disk tuning."""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from hireloom.llm.arrays import MAX_SLICE_BYTES
from hireloom.sources import files
from hireloom.sources.scratch import get_scratch_root

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TWO_LEVEL_MAP_CONF = "spark.sql.codegen.aggregate.map.twolevel.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable on the Python workers. Defaults to the active session."""
    spark = spark or SparkSession.active()
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    temp_dir = files.TempFolder(spark, get_scratch_root(spark), "code")
    path = f"{temp_dir.path}/{posixpath.basename(temp_dir.path)}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    temp_dir.remove_at_exit()
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless a limit is already configured.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(MAX_SLICE_BYTES))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete each action's shuffle files as soon as it finishes.

    Spark otherwise keeps them until the next garbage collection, so a chain of materialized tables
    needs disk space for all of its steps at once. An explicit session setting takes precedence.
    """
    return _temporary_conf_default(spark, _SHUFFLE_CLEANUP_CONF, "true")


def disable_two_level_aggregation(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, disable Spark's small first-level aggregation hash map.

    When a task has far more groups than the map can hold, it fills up immediately and every later
    row is looked up twice. An explicit session setting takes precedence.
    """
    return _temporary_conf_default(spark, _TWO_LEVEL_MAP_CONF, "false")


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)

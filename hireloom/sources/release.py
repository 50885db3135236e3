"""Atomic publishing of multiple tables.

Each job step writes to its own directory, and the tables are never moved. Once all writes and
checks succeed, the step commits a small manifest file that points to that directory. Readers rely
only on the manifest, so publishing needs no atomic directory rename and works on object stores.
Inputs are never modified or overwritten.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import asdict, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireloom.errors import IntegrityError
from hireloom.sources import files
from hireloom.sources.database import (
    MANIFEST,
    Database,
    LayeredTable,
    is_published,
    find_latest_batch,
    merge_layers,
    table_path,
)
from hireloom.sources.partitions import (
    Layer,
    LookupKey,
    materialize_if_size_unknown,
    write_layer,
)
from hireloom.sources.scratch import scratch_scope, get_scratch_root
from hireloom.sources.sizes import estimate_bytes

_MAX_CONCURRENT_ACTIONS = 8

# A DataFrame, or a callable that builds one in the background while the step continues.
Rows = DataFrame | Callable[[], DataFrame]


class StepOutput(Mapping[str, DataFrame]):
    """The uncommitted output of a running step.

    Writes and checks are submitted to Spark concurrently. Accessing a table blocks until its write
    finishes and reads the written files; tables the step has not written come from the source.
    """

    def __init__(self, source: Database, folder: str, pool: ThreadPoolExecutor) -> None:
        self.folder = folder
        self._source = source
        self._pool = pool
        self._actions: list[Future] = []
        self._written: dict[str, Future[StructType]] = {}
        self._layers: dict[str, LayeredTable] = {}
        self._frames: dict[str, DataFrame] = {}

    def submit(self, action: Callable[[], object]) -> Future:
        """Submit a Spark action that must succeed before anything is published."""
        thread_target = inheritable_thread_target(self._source.spark)(action)
        future = self._pool.submit(copy_context().run, thread_target)
        self._actions.append(future)
        return future

    def write(self, name: str, rows: Rows) -> None:
        """Write a table asynchronously. A callable may only read tables submitted before this one."""

        def run_write() -> StructType:
            df = rows if isinstance(rows, DataFrame) else rows()
            df.write.parquet(table_path(self.folder, name))
            return df.schema

        self._written[name] = self.submit(run_write)

    def write_layer(
        self,
        name: str,
        rows: DataFrame,
        layered_table: LayeredTable = LayeredTable(),
        by: LookupKey | None = None,
        read_layer: Callable[[Layer], DataFrame] | None = None,
    ) -> None:
        """Asynchronously add a layer to ``layered_table``, partitioned for lookups ``by`` a key.

        Older layers are read with ``read_layer`` and compacted into the new one until the next is
        more than twice its size. This keeps the layer count low and the total size under twice
        that of the largest layer.
        """

        def run_write() -> StructType:
            older_layers = list(layered_table.parts)
            dfs_to_merge = [materialize_if_size_unknown(rows)]
            size_bytes = estimate_bytes(dfs_to_merge[0])
            while older_layers and older_layers[-1].size <= 2 * size_bytes:
                size_bytes += older_layers[-1].size
                dfs_to_merge.insert(0, read_layer(older_layers.pop()))
            new_layer = write_layer(
                merge_layers(dfs_to_merge, layered_table.key),
                table_path(self.folder, name),
                by,
                size_bytes,
            )
            self._layers[name] = replace(
                layered_table, parts=[*older_layers, new_layer]
            )
            return rows.schema

        self._written[name] = self.submit(run_write)

    def write_all(self, tables: Mapping[str, Rows]) -> None:
        """Write multiple tables asynchronously."""
        for name, rows in tables.items():
            self.write(name, rows)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and read it back for use by downstream tables."""
        self.write(name, rows)
        return self[name]

    def require_empty(self, violations_df: DataFrame, message: str) -> None:
        """Submit a check that aborts publishing with an `IntegrityError` if there are violations."""
        summary_df = violations_df.selectExpr(
            "count(*)", "any_value(to_json(struct(*)))"
        )

        def run_check() -> None:
            count, example = summary_df.first()
            if count:
                raise IntegrityError(f"{message}: {count} cases, such as {example}")

        self.submit(run_check)

    def wait(self) -> None:
        """Block until all submitted actions succeed, or raise the first error."""
        for future in self._actions:
            future.result()

    def finish(self) -> dict:
        """Wait for all actions and return the manifest of written tables and the source of the rest.

        Streaming batches expire, so if the step read from one, its layers are copied to the output.
        """
        origin = source = self._source
        if origin.batch is not None:
            source = origin.source
            for name in sorted(set(origin.written) - self._written.keys()):
                layered_table = origin.layers(name)
                merged_df = merge_layers(
                    [origin.read(name, layer) for layer in layered_table.parts],
                    layered_table.key,
                )
                self.write_layer(name, merged_df, replace(layered_table, parts=()))
        self.wait()
        return {
            "tables": posixpath.basename(self.folder),
            "source": source.folder,
            "origin": origin.folder,
            "schemas": {
                name: future.result().jsonValue()
                for name, future in self._written.items()
            },
            "layers": {
                name: asdict(layered_table)
                for name, layered_table in self._layers.items()
            },
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._written:
            return self._source[name]
        if name not in self._frames:
            reader = self._source.spark.read.schema(self._written[name].result())
            self._frames[name] = reader.parquet(table_path(self.folder, name))
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(sorted({*self._written, *self._source}))

    def __len__(self) -> int:
        return sum(1 for _ in self)


Step = Callable[[Database, StepOutput], None]


def resolve_target(spark: SparkSession, target: str | None) -> str:
    """Return the given target, defaulting to a new directory under the session's scratch root."""
    if target is not None:
        return str(target)
    return files.TempFolder(spark, get_scratch_root(spark), "output").path


def publish(
    source_db: Database, target: str, step: Step, **metadata: object
) -> Database:
    """Run ``step`` on ``source_db`` and publish to ``target``, adding ``metadata`` to the manifest.

    Raises `FileExistsError`, before doing any work, if the target already holds published tables.
    A killed run leaves an orphaned directory that no manifest references and the next run ignores.
    """
    spark = source_db.spark
    target = files.qualify_path(source_db.spark, target)
    if target == source_db.folder:
        raise ValueError(f"{target} is the source; the target must be another folder")
    if is_published(spark, target) or find_latest_batch(spark, target):
        raise FileExistsError(f"{target} already holds published tables")
    output_folder = files.TempFolder(spark, target, "tables")
    draft_path = f"{output_folder.path}/_draft.json"
    manifest_path = f"{target}/{MANIFEST}"
    manifest = None
    try:
        with scratch_scope(), ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
            output = StepOutput(source_db, output_folder.path, pool)
            step(source_db, output)
            manifest = json.dumps({"origin_state": None, **output.finish(), **metadata})
        files.write_text(spark, draft_path, manifest)
        files.move_file(spark, draft_path, manifest_path)
    except BaseException:
        # A store may report a failure after committing the manifest. The tables are then live.
        if not (
            is_published(spark, target)
            and files.read_text(spark, manifest_path) == manifest
        ):
            output_folder.remove()
        raise
    return Database(spark, target).made_from(source_db)


def publish_or_reuse(source_db: Database, target: str, step: Step) -> Database:
    """Like `publish`, but reuse the output of an earlier run on the same, unchanged source."""
    if not is_published(source_db.spark, target):
        return publish(source_db, target, step, origin_state=source_db.state)
    published_db = Database(source_db.spark, target)
    published_db.require_made_from(source_db)
    return published_db.made_from(source_db)


def run_step(
    spark: SparkSession, source: str, target: str | None, step: Step
) -> Database:
    """Run ``step`` on the ``source`` directory and return the database published to ``target``."""
    return publish(Database(spark, source), resolve_target(spark, target), step)

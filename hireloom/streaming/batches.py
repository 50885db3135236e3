"""Run a stream in which each micro-batch publishes a full database snapshot, exactly once.

A batch writes only its own rows, as a layer on top of earlier ones, and `Database` exposes the
layers as one table. Layers are compacted until each is more than twice as large as the next, so a
table has few layers, and their total size is less than twice that of the largest.

There is no watermark, because a booking or a version must be compared with all earlier ones,
however old. Instead, lookup tables are partitioned by key, and each batch reads only the partitions
that contain its own keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireloom.model.tables import SCHEMAS
from hireloom.operators.frames import union_all
from hireloom.operators.joins import prefilter_for_batch, without
from hireloom.session import get_partition_bytes
from hireloom.sources import files
from hireloom.sources.database import (
    BATCHES_FOLDER,
    Database,
    LayeredTable,
    find_latest_batch,
    merge_layers,
)
from hireloom.sources.partitions import LookupKey, build_partition_filters
from hireloom.sources.release import StepOutput, publish, publish_or_reuse
from hireloom.sources.sizes import estimate_bytes
from hireloom.streaming.retention import RetentionManager, RetentionPolicy

QUARANTINE = "quarantine"
BATCH_BYTES = 1 << 30

_ARRIVALS_PER_PERIOD = 1 << 20

_retention_managers: dict[str, RetentionManager] = defaultdict(RetentionManager)


def arrival_lookup_key(column: str) -> LookupKey:
    """Build a range-partitioned key for an increasing id, so that a batch spans few periods."""
    return LookupKey(column, f"{column} div {_ARRIVALS_PER_PERIOD}")


def _lookup_rows_by_key(
    tables: Database, name: str, by: LookupKey, keys: DataFrame
) -> DataFrame:
    """Return the rows in a table's own layers whose key occurs in ``keys``."""
    layers = tables.layers(name)
    layer_filters = zip(
        layers.parts, build_partition_filters(layers.parts, by, keys), strict=True
    )
    layer_dfs = (
        tables.read(name, layer, partition_filter)
        for layer, partition_filter in layer_filters
    )
    return merge_layers(
        [prefilter_for_batch(df, by.column, keys, by.column) for df in layer_dfs],
        layers.key,
    )


class IndexCache:
    """Key-partitioned copies of stored rows. Each index is built once, on first use."""

    def __init__(self, stored: Database, folder: str) -> None:
        self._stored, self._folder = stored, folder
        self._open: dict[str, Database] = {}

    def find(
        self, name: str, df: DataFrame, by: LookupKey, keys: DataFrame
    ) -> DataFrame:
        """Return the rows of ``df`` whose key occurs in ``keys``.

        A given ``name`` must always refer to the same data. No index is built if the data fits in
        one partition.
        """
        if estimate_bytes(df) <= get_partition_bytes(df.sparkSession):
            return prefilter_for_batch(df, by.column, keys, by.column)

        def build_index(stored: Database, out: StepOutput) -> None:
            out.write_layer(name, df, by=by)

        if name not in self._open:
            self._open[name] = publish_or_reuse(
                self._stored, f"{self._folder}/{name}", build_index
            )
        return _lookup_rows_by_key(self._open[name], name, by, keys)


@dataclass(frozen=True)
class Batch:
    """A micro-batch's input ``rows``, the state from earlier batches, and its output layers.

    ``stored`` holds the tables as they were before the stream started, and ``indexes`` provides key
    lookups on them. ``previous`` is the previous batch's snapshot, or None in the first batch.
    """

    rows: DataFrame
    stored: Database
    indexes: IndexCache
    previous: Database | None
    out: StepOutput

    def earlier(self, table: str) -> DataFrame | None:
        """Return the full table as of the previous batch, or None in the first batch."""
        return None if self.previous is None else self.previous[table]

    def find(self, table: str, by: LookupKey, keys: DataFrame) -> list[DataFrame]:
        """Look up ``keys`` in the rows that earlier batches added with the lookup key ``by``.

        Returns a list of DataFrames to union with other rows. The list is empty in the first batch.
        """
        return (
            []
            if self.previous is None
            else [_lookup_rows_by_key(self.previous, table, by, keys)]
        )

    def unseen(self, df: DataFrame, key: str, *tables: str) -> DataFrame:
        """Return the rows whose ``key`` no earlier batch has added to any of the ``tables``.

        The tables must be partitioned by `arrival_lookup_key`.
        """
        if self.previous is None:
            return df
        seen_keys = union_all(
            self.find(table, arrival_lookup_key(key), df)[0].select(key)
            for table in tables
        )
        # Filtering on the batch's key range skips most files within the selected partitions.
        in_range = F.col(key).between(*self.rows.agg(F.min(key), F.max(key)).first())
        return without(df, key, seen_keys.filter(in_range), by=key)

    def add(
        self,
        table: str,
        df: DataFrame,
        key: str | None = None,
        on_stored: bool = False,
        by: LookupKey | None = None,
    ) -> None:
        """Append rows to a table, or upsert them on ``key``. Must be called in every batch.

        The table starts from the stored table of the same name if ``on_stored``, and otherwise
        starts empty. Later batches can `find` the rows using the lookup key ``by``.
        """
        if self.previous is None:
            self.out.write_layer(table, df, LayeredTable((), key, on_stored), by)
        else:
            layers = self.previous.layers(table)
            read_layer = partial(self.previous.read, table)
            self.out.write_layer(table, df, layers, by, read_layer)


@dataclass(frozen=True)
class Stream:
    """A stream definition: a ``log`` table, its arrival ``order`` column and a per-batch ``step``."""

    log: str
    order: str
    step: Callable[[Batch], None]


def lasting(tables: Database, target: str) -> Database:
    """Return the tables, republished under ``target`` if they are another stream's expiring batch."""
    if tables.batch is None:
        return tables
    return publish_or_reuse(tables, f"{target}/base", lambda tables, out: None)


def start(
    stream: Stream,
    tables: Database,
    inbox: str,
    target: str,
    interval: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
    retention: RetentionPolicy = RetentionPolicy(),
) -> StreamingQuery:
    """Process the Parquet files that arrive under ``inbox``, resuming from the last checkpoint.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; without one it stops after
    processing the currently available files. Each batch reads the oldest files, up to
    ``batch_bytes``. Resuming fails if the source tables have changed since the stream started.
    """
    spark, target = tables.spark, files.qualify_path(tables.spark, target)
    tables, latest = lasting(tables, target), None
    if find_latest_batch(spark, target):
        latest = Database(spark, target).made_from(tables)
        latest.require_made_from(tables)
    indexes, retention_manager = (
        IndexCache(tables, f"{target}/indexes"),
        _retention_managers[target],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal latest
        previous, expected_id = latest, 0 if latest is None else latest.batch + 1
        # Spark retries a batch if it stopped after the batch finished but before checkpointing it.
        if batch_id == expected_id - 1:
            return
        if batch_id != expected_id:
            raise RuntimeError(
                f"the checkpoint is at batch {batch_id}, but {target} awaits {expected_id}"
            )

        def run_step(stored: Database, out: StepOutput) -> None:
            stream.step(Batch(batch_df, stored, indexes, previous, out))

        folder = files.TempFolder(
            spark, f"{target}/{BATCHES_FOLDER}", f"{batch_id:012d}"
        )
        latest = publish(
            tables, folder.path, run_step, origin_state=tables.state, batch=batch_id
        )
        if previous is not None:
            latest.keep_listings(previous)
        retention_manager.record(folder, latest)
        retention_manager.expire(retention)

    stream_df = (
        spark.readStream.schema(SCHEMAS[stream.log])
        .options(**({} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}))
        .parquet(inbox, recursiveFileLookup=True)
    )
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger)
        .start()
    )

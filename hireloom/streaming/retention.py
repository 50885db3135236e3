"""Reclaim disk space from layers replaced by compaction, without breaking active readers.

Each batch publishes a snapshot. When a snapshot expires, its manifest is deleted, along with every
layer that no later snapshot references. An application deletes only its own output;
`find_obsolete_folders` lists what earlier applications left behind, for manual cleanup.
"""

from __future__ import annotations

import time
from collections import deque
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from hireloom.sources import files
from hireloom.sources.database import BATCHES_FOLDER, MANIFEST, Database, is_published


@dataclass(frozen=True)
class RetentionPolicy:
    """A snapshot is retained while it is among the last ``batches``, and for ``age`` after the next
    one is published. Set ``age`` above the runtime of any job that reads the stream's target.
    """

    batches: int = 2
    age: timedelta = timedelta(hours=6)

    def __post_init__(self) -> None:
        if self.batches < 1:
            raise ValueError("the newest batch must be kept")


class _Snapshot(NamedTuple):
    published_at: float
    paths: set[str]

    @classmethod
    def of(cls, batch: Database, published_at: float) -> _Snapshot:
        return cls(published_at, {f"{batch.folder}/{MANIFEST}", *batch.paths})


def _expire_snapshots(
    snapshots: deque[_Snapshot], retention: RetentionPolicy
) -> set[str]:
    """Drop expired snapshots from the queue and return the paths that are still referenced."""
    cutoff = time.time() - retention.age.total_seconds()
    while len(snapshots) > retention.batches and snapshots[1].published_at <= cutoff:
        snapshots.popleft()
    return set().union(*(snapshot.paths for snapshot in snapshots))


class RetentionManager:
    """Tracks and expires the batches that this application has published to one target."""

    def __init__(self) -> None:
        self._snapshots: deque[_Snapshot] = deque()
        self._contents: dict[files.TempFolder, list[str]] = {}

    def record(self, folder: files.TempFolder, batch: Database) -> None:
        """Register a batch that has just been published to its own folder."""
        self._snapshots.append(_Snapshot.of(batch, time.time()))
        # List the manifest first so that it is deleted before any table it references.
        self._contents[folder] = [
            f"{batch.folder}/{MANIFEST}",
            *map(batch.path, batch.written),
        ]

    def expire(self, retention: RetentionPolicy) -> None:
        """Delete the paths that only expired snapshots reference."""
        live_paths = _expire_snapshots(self._snapshots, retention)
        for folder, paths in list(self._contents.items()):
            for path in [path for path in paths if path not in live_paths]:
                folder.remove(path)
                paths.remove(path)
            if not paths:
                folder.remove()
                del self._contents[folder]


def find_obsolete_folders(
    spark: SparkSession, target: str, retention: RetentionPolicy = RetentionPolicy()
) -> list[str]:
    """List the folders in a stream's target that neither a restart nor a retained snapshot needs.

    These hold data that was still within retention when an application exited, or partial output
    from interrupted batches. Nothing is deleted, and it is safe to call while the stream runs.
    """
    parent = files.qualify_path(spark, f"{target}/{BATCHES_FOLDER}")
    folders = [f"{parent}/{name}" for name in files.children(spark, parent)]
    batches = [
        Database(spark, folder) for folder in folders if is_published(spark, folder)
    ]
    if not batches:
        return []
    publish_times = (
        files.get_path_fingerprint(spark, f"{batch.folder}/{MANIFEST}")[2] / 1000
        for batch in batches
    )
    live_paths = _expire_snapshots(
        deque(map(_Snapshot.of, batches, publish_times)), retention
    )

    def find_unreferenced(folder: str) -> list[str]:
        if folder in live_paths:
            return []
        if not any(path.startswith(f"{folder}/") for path in live_paths):
            return [folder]
        children = (f"{folder}/{name}" for name in files.children(spark, folder))
        return [path for child in children for path in find_unreferenced(child)]

    return [
        path
        for folder in folders
        if folder < batches[-1].folder
        for path in find_unreferenced(folder)
    ]

"""Replay a stored log through a stream, one chunk at a time in arrival order."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hireloom.sources import files
from hireloom.sources.database import Database
from hireloom.sources.release import StepOutput, publish_or_reuse, resolve_target
from hireloom.streaming.batches import Stream, lasting, start
from hireloom.streaming.retention import RetentionPolicy

DEFAULT_BATCHES = 3

_REPLAY_RETENTION = RetentionPolicy(age=timedelta(0))


def _split_log_step(
    tables: Database, out: StepOutput, stream: Stream, batches: int
) -> None:
    """Write the log as consecutive chunks of roughly equal size."""
    log = tables[stream.log]
    percentiles = [index / batches for index in range(1, batches + 1)]
    upper_bounds = log.agg(F.percentile_approx(stream.order, percentiles)).first()[
        0
    ] or [None]
    order_col = F.col(stream.order)
    for index, upper_bound in enumerate(upper_bounds[:-1]):
        out.write(f"stretch-{index:06d}", log.filter(order_col <= upper_bound))
        log = log.filter(order_col > upper_bound)
    out.write(f"stretch-{len(upper_bounds) - 1:06d}", log)


def replay(
    stream: Stream, spark: SparkSession, source: str, target: str | None, batches: int
) -> Database:
    """Replay the source's log in ``batches`` chunks and return the stream's output tables.

    Chunks are staged in ``<target>/backlog`` and moved to ``<target>/inbox`` one at a time. Calling
    this again with the same target resumes with the unprocessed chunks. Only the last two batches
    are retained.
    """
    if batches < 1:
        raise ValueError("a replay needs at least one batch")
    target = resolve_target(spark, target)
    tables = lasting(Database(spark, source), target)
    inbox = f"{target}/inbox"
    split_log = partial(_split_log_step, stream=stream, batches=batches)
    backlog = publish_or_reuse(tables, f"{target}/backlog", split_log)
    # The last chunk in the inbox may have been only partially moved.
    num_completed = max(0, len(files.children(spark, inbox)) - 1)
    for chunk in backlog.written[num_completed:]:
        backlog_path = backlog.path(chunk)
        inbox_path = f"{inbox}/{chunk}"
        for name in set(files.children(spark, backlog_path)) - set(
            files.children(spark, inbox_path)
        ):
            files.move_file(spark, f"{backlog_path}/{name}", f"{inbox_path}/{name}")
        # Files within a chunk are unordered, so they must be processed in a single batch.
        query = start(
            stream, tables, inbox, target, batch_bytes=None, retention=_REPLAY_RETENTION
        )
        query.awaitTermination()
    return Database(spark, target)

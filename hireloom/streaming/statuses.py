"""Normalize the statuses of records as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.model.rules import STATUS_DOMAINS
from hireloom.model.tables import CHANGES, STATUSES
from hireloom.operators.dictionary import extend_dictionary, normalize_statuses
from hireloom.operators.frames import select_columns
from hireloom.sources.feed import filter_changes, decode_valid_changes, unreadable
from hireloom.sources.scratch import materialize
from hireloom.streaming.batches import QUARANTINE, Batch, Stream, arrival_lookup_key
from hireloom.streaming.replay import DEFAULT_BATCHES, replay

STATUS_WRITES = "status_writes"


def _normalize_batch(batch: Batch) -> None:
    status_changes = filter_changes(batch.rows, *STATUS_DOMAINS)
    new_changes = batch.unseen(status_changes, "change_id", STATUS_WRITES, QUARANTINE)
    changes = materialize(new_changes.distinct())
    batch.add(QUARANTINE, unreadable(changes), by=arrival_lookup_key("change_id"))

    statuses = select_columns(
        decode_valid_changes(changes, ["status"]),
        "change_id",
        "airtable_id",
        "received_at",
        domain="source_table",
        status="record.status",
    ).replace(STATUS_DOMAINS, subset=["domain"])
    previous_dictionary = batch.earlier(STATUSES)
    if previous_dictionary is None:
        previous_dictionary = batch.stored[STATUSES]
    occurrences = statuses.withColumnsRenamed(
        {"change_id": "seen", "received_at": "used_at"}
    )
    dictionary = batch.out.save(
        STATUSES, extend_dictionary(previous_dictionary, occurrences)
    )
    normalized = normalize_statuses(statuses, dictionary, F.col("domain"))
    batch.add(STATUS_WRITES, normalized, by=arrival_lookup_key("change_id"))


STATUS_RULE = Stream(CHANGES, "change_id", _normalize_batch)


def stream_statuses(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Trim and dictionary-encode each incoming status, adding new statuses to the dictionary.

    Codes are assigned in arrival order and never change. Returns each change with its code.
    """
    normalized = replay(STATUS_RULE, spark, source, target, batches)[STATUS_WRITES]
    return normalized.select("change_id", "domain", "status", "status_code")

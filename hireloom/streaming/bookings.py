"""Accept or reject booking requests as they arrive.

The full history of screening claims is retained, partitioned by day and claim hash. A batch reads
only the partitions that contain its own claims, rather than scanning the screenings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.jobs.booking.requests import (
    BOOKING_OUTCOMES,
    explode_claims,
    build_new_screenings,
    resolve_booking_requests,
    get_stored_holders,
)
from hireloom.model.tables import (
    APPLICATIONS,
    BOOKING_REQUESTS,
    PROFILES,
    ROOMS,
    SCREENINGS,
    Tables,
    override_tables,
)
from hireloom.operators.frames import append_rows, select_columns, union_all
from hireloom.operators.joins import disable_broadcast
from hireloom.sources.partitions import LookupKey
from hireloom.sources.scratch import materialize
from hireloom.streaming.batches import Batch, Stream, arrival_lookup_key
from hireloom.streaming.replay import DEFAULT_BATCHES, replay

CLAIMS = "booking_claims"

_CLAIM_LOOKUP_KEY = LookupKey("claim", period="day")
# Parent table -> (foreign key column in the request, columns needed to resolve the request).
_PARENTS = {
    PROFILES: ("candidate_id", ["id", "candidate_id"]),
    APPLICATIONS: ("application_id", ["id"]),
    ROOMS: ("room_id", ["id", "airtable_id"]),
}


def _filter_to_referenced_parents(batch: Batch, requests: DataFrame) -> Tables:
    parents = {}
    for table, (foreign_key, columns) in _PARENTS.items():
        parent_df = batch.stored[table].select(*columns)
        keys = select_columns(requests, id=foreign_key)
        parents[table] = disable_broadcast(
            batch.indexes.find(table, parent_df, LookupKey("id"), keys)
        )
    return override_tables(batch.stored, parents)


def _find_conflicting_claims(batch: Batch, requests: DataFrame) -> DataFrame:
    """Return the existing screening claims whose hash matches a requested claim."""
    requested = explode_claims(requests)
    stored = batch.indexes.find(
        CLAIMS, explode_claims(batch.stored[SCREENINGS]), _CLAIM_LOOKUP_KEY, requested
    )
    return materialize(
        union_all([stored, *batch.find(CLAIMS, _CLAIM_LOOKUP_KEY, requested)])
    )


def _process_booking_batch(batch: Batch) -> None:
    requests = materialize(batch.unseen(batch.rows, "request_id", BOOKING_OUTCOMES))
    tables = _filter_to_referenced_parents(batch, requests)
    holders = get_stored_holders(_find_conflicting_claims(batch, requests))
    outcomes = materialize(resolve_booking_requests(requests, tables, holders))
    batch.add(BOOKING_OUTCOMES, outcomes, by=arrival_lookup_key("request_id"))
    new_screenings = build_new_screenings(outcomes)
    batch.add(
        SCREENINGS,
        append_rows(tables[SCREENINGS].limit(0), new_screenings),
        on_stored=True,
    )
    batch.add(CLAIMS, explode_claims(new_screenings), by=_CLAIM_LOOKUP_KEY)


BOOKINGS = Stream(BOOKING_REQUESTS, "request_id", _process_booking_batch)


def stream_bookings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Process booking requests as a stream and return the outcome of each.

    Each batch is checked against all existing screenings, and redelivered requests are ignored,
    so neither batch boundaries nor restarts can double-book a slot.
    """
    return select_columns(
        replay(BOOKINGS, spark, source, target, batches)[BOOKING_OUTCOMES],
        "request_id",
        "outcome",
        "scheduled_at",
        stored_screening_id=F.when(F.isnull("created_by"), F.col("screening_id")),
        created_by="created_by",
    )

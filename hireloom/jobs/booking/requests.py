"""Validate and process screening booking requests.

A booking has three claims (uniqueness keys): its slot key, its room and minute, and its application,
candidate and minute. A request that matches a screening on the last key is a duplicate; a match on
either of the others is a conflict. Screenings hold their claims regardless of status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import all_not_null, any_not_null, named, sort_key
from hireloom.functions.ids import composite_key, deterministic_uuid
from hireloom.functions.text import is_blank
from hireloom.functions.times import MINUTES_PER_DAY, epoch_minute
from hireloom.model.tables import (
    APPLICATIONS,
    BOOKING_REQUESTS,
    PROFILES,
    ROOMS,
    SCREENINGS,
    Tables,
    get_master_records,
)
from hireloom.operators.admission import find_rejected_requests
from hireloom.operators.frames import add_missing_columns, append_rows, select_columns
from hireloom.operators.joins import balanced_join, lookup, disable_broadcast, without
from hireloom.sources.database import DeclaredTables
from hireloom.sources.release import StepOutput, run_step
from hireloom.sources.scratch import materialize

BOOKING_OUTCOMES = "booking_outcomes"
CREATED_BY_COLUMN = {"created_by": "bigint"}

_REQUEST_COLUMNS = (
    "candidate_id",
    "application_id",
    "vendor_id",
    "room_id",
    "scheduled_at",
    "slot_key",
)
_CLAIM_KEYS = {
    "booking": ["application_id", "candidate_id", "minute"],
    "slot_key": ["slot_key"],
    "room_minute": ["room_id", "minute"],
}
_HOLDER_COLUMNS = {
    "id": "string",
    "airtable_id": "string",
    "created_at": "timestamp",
    **CREATED_BY_COLUMN,
}
_CLAIM_COLUMNS = [
    *(name for name in _REQUEST_COLUMNS if name != "vendor_id"),
    *_HOLDER_COLUMNS,
]

# Maps each claim type to a DataFrame with one row per held claim and its `holder`.
ClaimHolders = dict[str, DataFrame]


def _with_minute(df: DataFrame) -> DataFrame:
    return df.withColumn("minute", epoch_minute("scheduled_at"))


def explode_claims(df: DataFrame) -> DataFrame:
    """Explode screenings or requests into one row per claim, with its ``claim`` hash and ``day``.

    ``day`` is null for slot key claims. The remaining columns are populated only where
    `get_stored_holders` needs them for that claim type.
    """
    df = _with_minute(add_missing_columns(df, _HOLDER_COLUMNS))

    def build_claim_struct(claim_type: str, key_cols: list[str]) -> Column:
        has_minute = "minute" in key_cols
        required_cols = [
            *key_cols,
            *["scheduled_at"] * has_minute,
            *(_HOLDER_COLUMNS if claim_type == "booking" else ()),
        ]
        fields = {
            name: name if name in required_cols else F.lit(None)
            for name in _CLAIM_COLUMNS
        }
        day = F.floor(F.col("minute") / MINUTES_PER_DAY) if has_minute else F.lit(None)
        claim_hash = F.xxhash64(F.lit(claim_type), *key_cols)
        return F.when(
            all_not_null(*key_cols),
            F.struct(*named(claim=claim_hash, day=day, **fields)),
        )

    claims = F.array(
        *(
            build_claim_struct(claim_type, key_cols)
            for claim_type, key_cols in _CLAIM_KEYS.items()
        )
    )
    return df.select(F.inline(claims)).filter("claim IS NOT NULL")


def get_stored_holders(screenings: DataFrame) -> ClaimHolders:
    """Return the claims held by existing screenings, by claim type.

    A booking claim is held by its oldest screening, whose optional ``created_by`` identifies the
    originating request. For the other claim types, ``holder`` is only an existence flag.
    """
    screenings = _with_minute(add_missing_columns(screenings, CREATED_BY_COLUMN))
    screening_struct = F.struct("id", "airtable_id", "scheduled_at", "created_by")
    oldest_screening = F.min_by(screening_struct, sort_key("created_at", "id"))
    holders = {}
    for claim_type, key_cols in _CLAIM_KEYS.items():
        holder = oldest_screening if claim_type == "booking" else F.lit(True)
        holders[claim_type] = (
            screenings.filter(all_not_null(*key_cols))
            .groupBy(*key_cols)
            .agg(holder.alias("holder"))
        )
    return holders


def _join_claim_holders(
    requests: DataFrame, holders: ClaimHolders, prefix: str
) -> DataFrame:
    """Left join the holder of each claim type onto the requests as ``<prefix>_<claim_type>``.

    Broadcasting is disabled: the holder tables grow with the requests and compress well, so their
    on-disk size could lead Spark to broadcast a very large table.
    """
    for claim_type, key_cols in _CLAIM_KEYS.items():
        holders_df = holders[claim_type].withColumnRenamed(
            "holder", f"{prefix}_{claim_type}"
        )
        requests = balanced_join(requests, disable_broadcast(holders_df), key_cols)
    return requests


def _any_claim_held(prefix: str) -> Column:
    return any_not_null(*(f"{prefix}_{claim_type}" for claim_type in _CLAIM_KEYS))


def validate_requests(
    requests: DataFrame, tables: Tables, stored_holders: ClaimHolders
) -> DataFrame:
    """Deduplicate requests and add any validation ``error`` and the stored claim holders."""
    error = (
        F.when(
            ~all_not_null(*_REQUEST_COLUMNS) | is_blank("slot_key"),
            "MISSING_REQUIRED_BOOKING_REFS",
        )
        .when(F.isnull("candidate_unique_id"), "CANDIDATE_NOT_FOUND")
        .when(F.isnull("room_airtable_id"), "ROOM_NOT_FOUND")
    )
    return (
        _with_minute(requests.distinct())
        .transform(
            lookup, "candidate_id", tables[PROFILES], candidate_unique_id="candidate_id"
        )
        .transform(_join_claim_holders, stored_holders, "stored")
        .transform(lookup, "room_id", tables[ROOMS], room_airtable_id="airtable_id")
        .withColumn("error", error)
    )


def _get_accepted_holders(validated_df: DataFrame) -> ClaimHolders:
    """Return the claims of the requests accepted among those that match no existing screening."""
    eligible_df = validated_df.filter(
        F.isnull("error") & ~_any_claim_held("stored") & F.col("insertable")
    )
    claims = F.array(
        *(
            composite_key(claim_type, *key_cols)
            for claim_type, key_cols in _CLAIM_KEYS.items()
        )
    )
    rejected_df = find_rejected_requests(
        select_columns(eligible_df, id="request_id", claims=claims)
    )
    all_key_cols = dict.fromkeys(
        column for key_cols in _CLAIM_KEYS.values() for column in key_cols
    )
    holder = F.struct("request_id", "scheduled_at")
    accepted_df = materialize(
        select_columns(
            without(eligible_df, "request_id", rejected_df),
            *all_key_cols,
            holder=holder,
        )
    )
    return {
        claim_type: accepted_df.select(*key_cols, "holder")
        for claim_type, key_cols in _CLAIM_KEYS.items()
    }


def resolve_booking_requests(
    requests: DataFrame, tables: Tables, stored_holders: ClaimHolders
) -> DataFrame:
    """Return each distinct request with the outcome it would get under sequential processing.

    The ``request`` struct holds the original request fields. The screening columns, candidate code
    and upstream room id are populated only for ``CREATED`` and ``DEDUPED`` outcomes.
    """
    validated_df = materialize(
        validate_requests(requests, tables, stored_holders)
        .transform(lookup, "application_id", tables[APPLICATIONS], _application="id")
        .transform(
            lookup, "vendor_id", get_master_records(tables, "vendor"), _vendor="id"
        )
        .withColumn("insertable", all_not_null("_application", "_vendor"))
        .drop("_application", "_vendor")
    )
    request_id = F.col("request_id")
    creator_id = F.col("admitted_booking.request_id")
    first_conflict_id = F.least(
        "admitted_slot_key.request_id", "admitted_room_minute.request_id"
    )
    outcome = (
        F.when(F.isnotnull("error"), F.col("error"))
        .when(creator_id == request_id, "CREATED")
        .when(F.isnotnull("stored_booking") | (creator_id < request_id), "DEDUPED")
        .when(
            _any_claim_held("stored") | (first_conflict_id < request_id), "SLOT_TAKEN"
        )
        .otherwise("FK_VIOLATION")
    )
    new_id = deterministic_uuid(SCREENINGS, creator_id, *_CLAIM_KEYS["booking"])
    result_cols = {
        "screening_id": F.coalesce("stored_booking.id", new_id),
        "screening_airtable_id": F.col("stored_booking.airtable_id"),
        "scheduled_at": F.coalesce(
            "stored_booking.scheduled_at", "admitted_booking.scheduled_at"
        ),
        "created_by": F.coalesce("stored_booking.created_by", creator_id),
        "candidate_unique_id": F.col("candidate_unique_id"),
        "room_airtable_id": F.col("room_airtable_id"),
    }
    is_booked = F.col("outcome").isin("CREATED", "DEDUPED")
    joined_df = _join_claim_holders(
        validated_df, _get_accepted_holders(validated_df), "admitted"
    )
    return select_columns(
        joined_df.withColumn("outcome", outcome),
        "request_id",
        "outcome",
        **{name: F.when(is_booked, value) for name, value in result_cols.items()},
        request=F.struct(*_REQUEST_COLUMNS, "requested_at"),
    )


def build_new_screenings(outcomes: DataFrame) -> DataFrame:
    """Build a screening row for each ``CREATED`` request, with the request id as ``created_by``."""
    return select_columns(
        outcomes.filter("outcome = 'CREATED'"),
        "created_by",
        id="screening_id",
        **{name: f"request.{name}" for name in _REQUEST_COLUMNS},
        created_at="request.requested_at",
        updated_at="request.requested_at",
    )


def _booking_step(tables: Tables, out: StepOutput) -> None:
    screenings = tables[SCREENINGS]
    resolved_df = resolve_booking_requests(
        tables[BOOKING_REQUESTS], tables, get_stored_holders(screenings)
    )
    outcomes = out.save(BOOKING_OUTCOMES, resolved_df)
    out.write(SCREENINGS, append_rows(screenings, build_new_screenings(outcomes)))


def admit_bookings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Book the requested screenings as if the requests were processed sequentially in id order.

    A duplicate request resolves to the existing screening, no slot is double-booked, and an invalid
    request gets an error outcome instead of failing the batch. Returns the outcome of each request.
    """
    return run_step(spark, source, target, _booking_step)[BOOKING_OUTCOMES].drop(
        "request"
    )


def precheck_booking_requests(spark: SparkSession, source: str) -> DataFrame:
    """Validate each request independently against existing screenings, without booking anything."""
    tables = DeclaredTables(spark, source)
    return select_columns(
        validate_requests(
            tables[BOOKING_REQUESTS], tables, get_stored_holders(tables[SCREENINGS])
        ),
        "request_id",
        "error",
        replay_of="stored_booking.id",
        slot_key_taken=F.isnotnull("stored_slot_key"),
        room_minute_taken=F.isnotnull("stored_room_minute"),
    )

"""Unique keys, check constraints and foreign keys of the target schema."""

from __future__ import annotations

from hireloom.model.constraints import (
    OnDelete,
    ReferenceTarget,
    ForeignKey,
    UniqueKey,
    in_range,
    not_null,
    one_of,
)
from hireloom.model.tables import (
    ANSWERS,
    APPLICATION_KEY,
    APPLICATIONS,
    ASSIGNMENT_KEY,
    ASSIGNMENTS,
    BOOKING_REQUESTS,
    CAPTIONS,
    CHANGES,
    DEPARTMENT_DOCUMENTS,
    INTERVIEW_ROUNDS,
    KEYED_RESULTS,
    MASTERS,
    ONBOARDING_EVENTS,
    OPENING_LOCATIONS,
    OPENINGS,
    PROFILES,
    QUESTIONS,
    RANKING_JOBS,
    RATINGS,
    REQUIREMENTS,
    ROOM_VENDORS,
    ROOMS,
    SCREENINGS,
    SELECTIONS,
    SESSIONS,
    SLOT_OVERRIDES,
    STATUSES,
    UNIFIED_ASSESSMENTS,
    VENDOR_OPENINGS,
    Tables,
)

UNIQUE_APPLICATION = UniqueKey("application_key", APPLICATIONS, APPLICATION_KEY)
UNIQUE_CANDIDATE_CODE = UniqueKey("candidate_code", PROFILES, ("candidate_id",))
UNIQUE_SLOT_KEY = UniqueKey("slot_key", SCREENINGS, ("slot_key",))
UNIQUE_EVENT = UniqueKey("event_id", SCREENINGS, ("event_id",))
UNIQUE_ROOM_TIME = UniqueKey("room_time", SCREENINGS, ("room_id", "scheduled_at"))
UNIQUE_SCREENING_KEYS = (UNIQUE_SLOT_KEY, UNIQUE_EVENT, UNIQUE_ROOM_TIME)

# Keys that the application assumes are unique, but that only hold after deduplication.
PLANNED_UNIQUE_KEYS = (
    UNIQUE_APPLICATION,
    *UNIQUE_SCREENING_KEYS,
    UNIQUE_CANDIDATE_CODE,
    UniqueKey("username", MASTERS, ("name",), where="kind = 'user'"),
)

UNIQUE_KEYS = (
    *PLANNED_UNIQUE_KEYS,
    UniqueKey("opening_code", OPENINGS, ("opening_id",)),
    UniqueKey("assignment_key", ASSIGNMENTS, ASSIGNMENT_KEY),
    UniqueKey("candidate_skill", RATINGS, ("candidate_id", "skill_id")),
    UniqueKey("status_code", STATUSES, ("domain", "code")),
)

DIFFICULTY_LEVELS = ("easy", "moderate", "difficult")

# Allowed onboarding event types; "bgv" is the background check.
MILESTONES = (
    "vendor_onboarding",
    "internal_onboarding",
    "client_onboarding",
    "end_client_onboarding",
    "bgv",
    "bgv_doc_submission",
    "sow_signing",
    "crc_confirmation",
)

RATING_RANGES = (
    in_range(RATINGS, "overall_rating", 1, 5),
    in_range(RATINGS, "pre_screening_ai_rating", 0, 5),
    in_range(RATINGS, "self_rating", 1, 10),
)

# Columns that must be populated for a record to be stored.
REQUIRED_COLUMNS = {
    **dict.fromkeys(
        (PROFILES, APPLICATIONS, SCREENINGS, OPENINGS), ("id", "airtable_id")
    ),
    ASSIGNMENTS: ASSIGNMENT_KEY,
    RATINGS: ("id", "candidate_id", "skill_id"),
    ROOMS: ("id",),
    BOOKING_REQUESTS: ("request_id", "requested_at"),
    CHANGES: ("change_id", "source_table", "airtable_id", "modified_at", "received_at"),
    SESSIONS: ("id", "opening_id", "candidate_id"),
    MASTERS: ("id", "kind"),
    STATUSES: ("id", "domain", "code", "label"),
    RANKING_JOBS: ("id", "jd"),
    CAPTIONS: ("screening_id",),
    ONBOARDING_EVENTS: ("id",),
}

CHECKS = (
    *not_null(PROFILES, "candidate_id", "candidate_name"),
    *not_null(APPLICATIONS, *APPLICATION_KEY, "status"),
    *not_null(SCREENINGS, "application_id", "candidate_id", "scheduled_at"),
    *not_null(OPENINGS, "opening_id", "client_id", "job_title", "status"),
    in_range(PROFILES, "communication_rating", 1, 5),
    in_range(PROFILES, "confidence_rating", 1, 5),
    *RATING_RANGES,
    one_of(ASSIGNMENTS, "role", "screener", "tech_screener", "form_filler"),
    one_of(
        SESSIONS,
        "status",
        "not_started",
        "in_progress",
        "paused",
        "completed",
        "abandoned",
    ),
)


def master_reference_target(kind: str) -> ReferenceTarget:
    """Return the foreign key target for master records of the given kind."""
    return ReferenceTarget(MASTERS, where=f"kind = {kind!r}")


SCREENER_REFERENCES = (
    ForeignKey(
        APPLICATIONS,
        "form_filled_by_id",
        master_reference_target("screener"),
        OnDelete.SET_NULL,
    ),
    ForeignKey(
        SCREENINGS,
        "screener_id",
        master_reference_target("screener"),
        OnDelete.SET_NULL,
    ),
)

# Each table's domain in the status lookup table.
STATUS_DOMAINS = {
    APPLICATIONS: "application",
    OPENINGS: "opening",
    SCREENINGS: "screening",
}

STATUS_REFERENCES = tuple(
    ForeignKey(table, "status_config_id", ReferenceTarget(STATUSES))
    for table in STATUS_DOMAINS
)

# References by upstream id or business key. They are not enforced, so they never block a delete.
LOGICAL_REFERENCES = (
    ForeignKey(
        RATINGS,
        "candidate_id",
        ReferenceTarget(PROFILES, "airtable_id"),
        OnDelete.IGNORE,
    ),
    ForeignKey(
        RATINGS,
        "application_id",
        ReferenceTarget(APPLICATIONS, "airtable_id"),
        OnDelete.IGNORE,
    ),
    ForeignKey(
        SESSIONS, "opening_id", ReferenceTarget(OPENINGS, "opening_id"), OnDelete.IGNORE
    ),
)

REFERENCES = (
    ForeignKey(PROFILES, "vendors_id", master_reference_target("vendor")),
    ForeignKey(PROFILES, "location_id", master_reference_target("location")),
    ForeignKey(APPLICATIONS, "profiles_database_id", ReferenceTarget(PROFILES)),
    ForeignKey(APPLICATIONS, "openings_id", ReferenceTarget(OPENINGS)),
    ForeignKey(APPLICATIONS, "vendor_id", master_reference_target("vendor")),
    ForeignKey(SCREENINGS, "application_id", ReferenceTarget(APPLICATIONS)),
    ForeignKey(SCREENINGS, "candidate_id", ReferenceTarget(PROFILES)),
    ForeignKey(SCREENINGS, "vendor_id", master_reference_target("vendor")),
    ForeignKey(SCREENINGS, "room_id", ReferenceTarget(ROOMS), OnDelete.SET_NULL),
    ForeignKey(OPENINGS, "client_id", master_reference_target("client")),
    ForeignKey(OPENINGS, "client_department_id", master_reference_target("department")),
    ForeignKey(
        ASSIGNMENTS,
        "screener_id",
        master_reference_target("screener"),
        OnDelete.CASCADE,
    ),
    ForeignKey(
        ASSIGNMENTS, "application_id", ReferenceTarget(APPLICATIONS), OnDelete.CASCADE
    ),
    ForeignKey(RATINGS, "skill_id", master_reference_target("skill"), OnDelete.CASCADE),
    *SCREENER_REFERENCES,
    *STATUS_REFERENCES,
    *LOGICAL_REFERENCES,
)

# Links a user to its screener, a department to its client, or an alias to its canonical skill.
MASTER_PARENT_REFERENCE = ForeignKey(
    MASTERS, "parent_id", ReferenceTarget(MASTERS), OnDelete.SET_NULL
)


def _cascade_references(table: str, **targets: ReferenceTarget) -> list[ForeignKey]:
    return [
        ForeignKey(table, column, target, OnDelete.CASCADE)
        for column, target in targets.items()
    ]


_SKILL = master_reference_target("skill")
_VENDOR = master_reference_target("vendor")

# Foreign keys on tables and columns that only exist after a job has added them.
ADDED_REFERENCES = (
    ForeignKey(SLOT_OVERRIDES, "room_id", ReferenceTarget(ROOMS), OnDelete.SET_NULL),
    ForeignKey(
        RATINGS, "profiles_database_id", ReferenceTarget(PROFILES), OnDelete.SET_NULL
    ),
    ForeignKey(
        RATINGS, "applications_id", ReferenceTarget(APPLICATIONS), OnDelete.SET_NULL
    ),
    ForeignKey(APPLICATIONS, "candidate_id", ReferenceTarget(PROFILES)),
    *_cascade_references(OPENING_LOCATIONS, openings_id=ReferenceTarget(OPENINGS)),
    *_cascade_references(
        OPENING_LOCATIONS, location_id=master_reference_target("location")
    ),
    *_cascade_references(
        VENDOR_OPENINGS, openings_id=ReferenceTarget(OPENINGS), vendor_id=_VENDOR
    ),
    *_cascade_references(
        ROOM_VENDORS, room_id=ReferenceTarget(ROOMS), vendor_id=_VENDOR
    ),
    *_cascade_references(
        DEPARTMENT_DOCUMENTS, department_id=master_reference_target("department")
    ),
    *_cascade_references(
        DEPARTMENT_DOCUMENTS, document_id=master_reference_target("document")
    ),
    *_cascade_references(
        INTERVIEW_ROUNDS, application_id=ReferenceTarget(APPLICATIONS)
    ),
    *_cascade_references(
        REQUIREMENTS, openings_id=ReferenceTarget(OPENINGS), skill_id=_SKILL
    ),
    *_cascade_references(QUESTIONS, skill_map_id=ReferenceTarget(REQUIREMENTS)),
    *_cascade_references(
        ANSWERS,
        session_id=ReferenceTarget(SESSIONS),
        opening_skill_question_id=ReferenceTarget(QUESTIONS),
    ),
    *_cascade_references(
        KEYED_RESULTS,
        session_id=ReferenceTarget(SESSIONS),
        skill_map_id=ReferenceTarget(REQUIREMENTS),
    ),
    *_cascade_references(KEYED_RESULTS, skill_id=_SKILL),
    *_cascade_references(
        UNIFIED_ASSESSMENTS, profile_id=ReferenceTarget(PROFILES), skill_id=_SKILL
    ),
    ForeignKey(
        UNIFIED_ASSESSMENTS,
        "application_id",
        ReferenceTarget(APPLICATIONS),
        OnDelete.SET_NULL,
    ),
    *_cascade_references(SELECTIONS, application_id=ReferenceTarget(APPLICATIONS)),
    *_cascade_references(ONBOARDING_EVENTS, selected_id=ReferenceTarget(APPLICATIONS)),
)
# Foreign keys on onboarding events are only enforced once the selections table exists.
_ENFORCEMENT_MARKER_TABLES = {ONBOARDING_EVENTS: SELECTIONS}


def get_added_references(tables: Tables, *parent_tables: str) -> list[ForeignKey]:
    """Return the added foreign keys present in ``tables``, optionally filtered by parent table."""
    return [
        reference
        for reference in ADDED_REFERENCES
        if (not parent_tables or reference.parent.table in parent_tables)
        and _ENFORCEMENT_MARKER_TABLES.get(reference.table, reference.table) in tables
        and reference.column in tables[reference.table].columns
    ]


def get_added_references_to_kind(tables: Tables, kind: str) -> list[ForeignKey]:
    """Return the added foreign keys in ``tables`` that reference master records of ``kind``."""
    master_references = get_added_references(tables, MASTERS)
    return [
        reference
        for reference in master_references
        if reference.parent == master_reference_target(kind)
    ]


def get_foreign_keys_to(tables: Tables, *parent_tables: str) -> list[ForeignKey]:
    """Return the enforced foreign keys to the given tables, following cascades recursively."""
    direct_references = [
        reference
        for reference in (
            *REFERENCES,
            MASTER_PARENT_REFERENCE,
            *get_added_references(tables, *parent_tables),
        )
        if reference.parent.table in parent_tables
        and reference.on_delete is not OnDelete.IGNORE
    ]
    cascade_tables = {
        reference.table
        for reference in direct_references
        if reference.on_delete is OnDelete.CASCADE
    }
    transitive_references = (
        get_foreign_keys_to(tables, *sorted(cascade_tables)) if cascade_tables else []
    )
    return list(dict.fromkeys([*direct_references, *transitive_references]))

"""Table names, declared schemas and helpers for selecting master records by kind."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]

PROFILES = "profiles_database"
APPLICATIONS = "applications_id"
SCREENINGS = "screenings"
ASSIGNMENTS = "screener_assignments"
RATINGS = "candidate_skill_map"
OPENINGS = "openings"
ROOMS = "rooms"
BOOKING_REQUESTS = "booking_requests"
CHANGES = "sync_changes"
SESSIONS = "assessment_sessions"
MASTERS = "master_records"
STATUSES = "status_config"
RANKING_JOBS = "ranking_jobs"
CAPTIONS = "screening_transcripts"
ONBOARDING_EVENTS = "onboarding_events"

# Nested in rooms.slot_overrides until the first sync extracts them into their own table.
SLOT_OVERRIDES = "screening_slot_overrides"

# Tables that jobs create by normalizing array and flat columns.
OPENING_LOCATIONS = "opening_locations"
VENDOR_OPENINGS = "vendor_openings"
ROOM_VENDORS = "room_vendors"
DEPARTMENT_DOCUMENTS = "department_documents"
INTERVIEW_ROUNDS = "interview_rounds"
REQUIREMENTS = "skill_map"
QUESTIONS = "opening_skill_question"
ANSWERS = "opening_assessment_answer"
KEYED_RESULTS = "opening_assessment_result"
UNIFIED_ASSESSMENTS = "candidate_skill_assessments"
SELECTIONS = "selected_candidates"

# Report tables holding constraint validation results for the tables that a job publishes.
UNIQUE_DECLARATIONS = "unique_declarations"
ORPHANS = "orphans"
FAILED_CHECKS = "failed_checks"

CORE_SCHEMAS = {
    PROFILES: """
        id string, airtable_id string, candidate_id string, candidate_name string,
        candidate_contact string, candidate_email string, notice_period string, cv_link string,
        location_id string, vendors_id string, ctc_lpa decimal(8,2), candidate_document string,
        career_gap string, communication_rating int, confidence_rating int,
        last_working_day date, is_resigned boolean, is_draft boolean, sync_status string,
        candidate_skills array<struct<
            skill_id string, assessment_stage string, overall_rating int, created_at timestamp>>,
        created_at timestamp, updated_at timestamp, vendor_id string, edited_psr string,
        compliance_result string, compliance_summary string, candidate_cost decimal(18,4),
        bench_type string, candidate_type string, recruitment_notes string,
        tech_self_rating string, comments string, screening_report string""",
    APPLICATIONS: """
        id string, airtable_id string, profiles_database_id string, openings_id string,
        vendor_id string, status string, status_config_id string, form_filled_by_id string,
        candidate_type string, bench_type string, candidate_cost decimal(12,2),
        recruitment_notes string, candidate_document string, compliance_violations string,
        compliance_violations_remarks string, created_at timestamp, updated_at timestamp,
        pre_l1_date_and_time timestamp,
        client_l1_screening_at timestamp, client_l1_meeting_link string,
        client_l2_screening_at timestamp, client_l2_meeting_link string,
        client_l3_screening_at timestamp, client_l3_meeting_link string,
        update_airtable boolean, pre_l1_transcript string, screening_report_link string,
        post_screening_report string, transcript string, form_filled_by string""",
    SCREENINGS: """
        id string, airtable_id string, application_id string, candidate_id string,
        vendor_id string, room_id string, screener_id string, scheduled_at timestamp,
        slot_key string, event_id string, status string, status_config_id string,
        meeting_link string, pre_screening_report string, post_screening_report string,
        screening_report_link string, transcript string, question_wise_assessment string,
        interview_breadth_rating decimal(5,2), interview_depth_rating decimal(5,2),
        overall_coverage_pct decimal(5,2), created_at timestamp, updated_at timestamp,
        candidate_name string, skill string, cv_link string, candidate_profile_id string,
        screener_assigned string, ai_interview_link string, screener_evaluation_report string,
        test_date timestamp, legacy_date timestamp, slotkey string""",
    ASSIGNMENTS: """
        screener_id string, application_id string, role string, assigned_at timestamp""",
    RATINGS: """
        id bigint, candidate_id string, application_id string, skill_id string, self_rating int,
        number_of_projects int, pre_screening_ai_rating int, assessed boolean,
        conceptual_rating float, practical_rating float, coding_rating float,
        overall_rating int, skills_violation_justification string, created_at timestamp""",
    OPENINGS: """
        id string, airtable_id string, opening_id bigint, job_title string, client_id string,
        client_department_id string, status string, status_config_id string,
        is_exclusive boolean, job_group array<string>, max_ctc_lpa decimal(8,2),
        partner_recruitment_fee_pct decimal(8,2), job_description string,
        location_links array<string>, vendor_links array<string>,
        required_skills array<struct<skill_id string, level_id bigint>>,
        questions array<struct<question_id bigint, skill_id string, difficulty_level string>>,
        sync_status string, created_at timestamp, updated_at timestamp""",
    ROOMS: """
        id string, airtable_id string, room_name string, daily_start_time int,
        daily_end_time int, days_of_week array<string>, slot_duration_minutes int,
        is_active boolean, vendor_links array<string>,
        slot_overrides array<struct<
            airtable_id string, date_time timestamp, status string, updated_at timestamp>>,
        created_at timestamp""",
    BOOKING_REQUESTS: """
        request_id bigint, candidate_id string, application_id string, vendor_id string,
        room_id string, scheduled_at timestamp, slot_key string, requested_at timestamp""",
    CHANGES: """
        change_id bigint, source_table string, airtable_id string, modified_at timestamp,
        received_at timestamp, payload string""",
    SESSIONS: """
        id string, opening_id bigint, candidate_id string, status string, start_time timestamp,
        end_time timestamp,
        answers array<struct<
            id bigint, question_id bigint, is_correct boolean, time_spent_seconds int,
            created_at timestamp>>,
        created_at timestamp""",
    MASTERS: """
        id string, kind string, airtable_id string, name string, status string, category string,
        parent_id string, poc_mail_id string, additional_poc_mail_ids string,
        document_ids array<string>, created_at timestamp""",
    STATUSES: """
        id string, domain string, code string, label string, is_terminal boolean,
        sort_order smallint, created_at timestamp""",
}

# The core tables are required; these three are optional.
SCHEMAS = {
    **CORE_SCHEMAS,
    RANKING_JOBS: """
        id bigint, openings_id string, jd string, to_rank array<string>, created_at timestamp""",
    CAPTIONS: "screening_id string, transcript string",
    ONBOARDING_EVENTS: """
        id string, selected_id string, event_type string, event_date date, status string,
        notes string, created_at timestamp, updated_at timestamp""",
}

APPLICATION_KEY = ("profiles_database_id", "openings_id", "vendor_id")
ASSIGNMENT_KEY = ("screener_id", "application_id", "role")

_PRIMARY_KEY_OVERRIDES = {
    BOOKING_REQUESTS: ("request_id",),
    CHANGES: ("change_id",),
    CAPTIONS: ("screening_id",),
    SELECTIONS: ("application_id",),
    ONBOARDING_EVENTS: ("selected_id", "event_type"),
    ASSIGNMENTS: ASSIGNMENT_KEY,
    OPENING_LOCATIONS: ("openings_id", "location_id"),
    VENDOR_OPENINGS: ("openings_id", "vendor_id"),
    ROOM_VENDORS: ("room_id", "vendor_id"),
    DEPARTMENT_DOCUMENTS: ("department_id", "document_id"),
    INTERVIEW_ROUNDS: ("application_id", "round_type"),
    UNIFIED_ASSESSMENTS: (
        "profile_id",
        "application_id",
        "skill_id",
        "assessment_stage",
    ),
}

# The status of a new, unprocessed application.
INITIAL_STATUS = "Candidate Created"


@cache
def declared_schema(table: str) -> StructType:
    """Return the declared schema of ``table``."""
    return StructType.fromDDL(SCHEMAS[table])


def primary_key(table: str) -> tuple[str, ...]:
    """Return the primary key columns of ``table``."""
    return _PRIMARY_KEY_OVERRIDES.get(table, ("id",))


def row_key(table: str) -> Column:
    """Concatenate the primary key into one string column, for reports spanning several tables."""
    return F.concat_ws("|", *primary_key(table))


def get_master_records(tables: Tables, kind: str) -> DataFrame:
    """Return the master records of one kind, such as ``vendor``, ``screener`` or ``skill``."""
    return tables[MASTERS].filter(F.col("kind") == kind)


def select_vendors(tables: Tables, vendor_ids: Sequence[str]) -> DataFrame:
    """Return the vendors with the given ids, or all vendors if ``vendor_ids`` is empty."""
    vendors_df = get_master_records(tables, "vendor")
    return (
        vendors_df.filter(F.col("id").isin(*vendor_ids)) if vendor_ids else vendors_df
    )


def override_tables(tables: Tables, overrides: Tables) -> Tables:
    """Return a view of ``tables`` in which ``overrides`` replace tables of the same name."""
    return ChainMap(overrides, tables)

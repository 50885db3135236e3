"""Ingest vendor submissions. A phone number is owned by the first vendor to submit it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import as_column
from hireloom.functions.ids import deterministic_uuid
from hireloom.functions.text import phone_key
from hireloom.jobs.sync.feeds import (
    OPENING_LINK,
    VENDOR_LINK,
    Feed,
    with_synced_columns,
)
from hireloom.model.tables import (
    APPLICATION_KEY,
    APPLICATIONS,
    CHANGES,
    INITIAL_STATUS,
    PROFILES,
    Tables,
)
from hireloom.operators.frames import append_rows, select_columns
from hireloom.operators.joins import balanced_join
from hireloom.operators.survivors import creation_order
from hireloom.sources.feed import UNREADABLE, filter_changes, decode
from hireloom.sources.release import StepOutput, run_step
from hireloom.sources.scratch import materialize

SUBMISSION_OUTCOMES = "submission_outcomes"
INVALID_SUBMISSIONS = "submissions_quarantine"

_SUBMISSION_FEED = Feed(
    "submissions",
    {"candidate_name": as_column, "candidate_contact": as_column},
    {"openings_id": OPENING_LINK, "vendor_id": VENDOR_LINK},
)


def _prepare_submissions(tables: Tables) -> DataFrame:
    """Deduplicate and parse submissions, adding ``phone``, foreign keys and any rejection ``reason``."""
    changes = filter_changes(tables[CHANGES], _SUBMISSION_FEED.table).distinct()
    parsed_df = with_synced_columns(
        decode(changes, list(_SUBMISSION_FEED.members.values())),
        tables,
        _SUBMISSION_FEED,
    )
    reason = (
        F.when(F.isnull("record"), UNREADABLE)
        .when(F.isnull("phone"), "no_phone")
        .when(F.isnull("openings_id"), "unknown_opening")
        .when(F.isnull("vendor_id"), "unknown_vendor")
    )
    normalized_df = parsed_df.withColumn("phone", phone_key("candidate_contact"))
    return normalized_df.withColumn("reason", reason).drop("record")


def _match_profiles_by_phone(submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match each submission by phone to the oldest existing profile, or else the first submitted."""
    existing_profiles = (
        profiles.groupBy(phone_key("candidate_contact").alias("phone"))
        .agg(F.min_by(F.struct("id", "vendors_id"), creation_order()).alias("stored"))
        .filter("phone IS NOT NULL")
    )
    first_submissions = submissions.groupBy("phone").agg(
        F.min(F.struct("change_id", "vendor_id")).alias("new")
    )
    is_new_phone = F.isnull("stored")
    new_id = deterministic_uuid(PROFILES, "new.change_id", "phone")
    profiles_by_phone = select_columns(
        first_submissions.join(existing_profiles, "phone", "left"),
        "phone",
        stored_profile_id="stored.id",
        profiles_database_id=F.coalesce("stored.id", new_id),
        owner_id=F.when(is_new_phone, F.col("new.vendor_id")).otherwise(
            F.col("stored.vendors_id")
        ),
        founding_change=F.when(is_new_phone, F.col("new.change_id")),
    )
    return balanced_join(submissions, profiles_by_phone, "phone")


def resolve_submissions(submissions: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``outcome`` each valid submission would get if processed in ``change_id`` order."""
    matched_df = _match_profiles_by_phone(submissions, tables[PROFILES])
    existing_keys = tables[APPLICATIONS].select(*APPLICATION_KEY).dropna().distinct()
    first_applications = (
        matched_df.groupBy(*APPLICATION_KEY)
        .agg(F.min("change_id").alias("applying_change"))
        .join(existing_keys, list(APPLICATION_KEY), "left_anti")
    )
    change_id = F.col("change_id")
    outcome = (
        F.when(change_id == F.col("founding_change"), "NEW_PROFILE")
        .when(F.col("owner_id") != F.col("vendor_id"), "OTHER_VENDOR")
        .when(change_id == F.col("applying_change"), "NEW_APPLICATION")
        .otherwise("DUPLICATE")
    )
    joined_df = balanced_join(matched_df, first_applications, APPLICATION_KEY)
    return joined_df.withColumn("outcome", outcome).drop(
        "founding_change", "applying_change"
    )


def _new_row_defaults() -> dict[str, Column]:
    """Return defaults for new rows. A placeholder keeps ``airtable_id`` unique until synced upstream."""
    return {
        "airtable_id": F.concat(F.lit("local:"), "id"),
        "created_at": F.col("received_at"),
        "updated_at": F.col("received_at"),
        "sync_status": F.lit("PENDING"),
    }


def _intake_step(tables: Tables, out: StepOutput) -> None:
    submissions = materialize(_prepare_submissions(tables))
    invalid_df = submissions.filter("reason IS NOT NULL")
    out.write(
        INVALID_SUBMISSIONS, invalid_df.select(*tables[CHANGES].columns, "reason")
    )
    valid_df = submissions.filter("reason IS NULL").drop("payload", "reason")
    outcomes = out.save(SUBMISSION_OUTCOMES, resolve_submissions(valid_df, tables))

    new_profiles = select_columns(
        outcomes.filter("outcome = 'NEW_PROFILE'"),
        "candidate_name",
        "candidate_contact",
        "received_at",
        id="profiles_database_id",
        vendors_id="vendor_id",
    )
    new_applications = select_columns(
        outcomes.filter("outcome IN ('NEW_PROFILE', 'NEW_APPLICATION')"),
        *APPLICATION_KEY,
        "received_at",
        id=deterministic_uuid(APPLICATIONS, *APPLICATION_KEY),
        status=F.lit(INITIAL_STATUS),
    )
    out.write(
        PROFILES, append_rows(tables[PROFILES], new_profiles, _new_row_defaults())
    )
    out.write(
        APPLICATIONS,
        append_rows(tables[APPLICATIONS], new_applications, _new_row_defaults()),
    )


def admit_submissions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create profiles and applications from the vendor submissions in the change feed.

    A new phone number creates a profile. A known one is rejected if another vendor owns it, or if
    the vendor has already submitted it to the opening. Invalid submissions are quarantined with a
    reason. Returns the outcome of each submission.
    """
    output_tables = run_step(spark, source, target, _intake_step)
    invalid_df = select_columns(
        output_tables[INVALID_SUBMISSIONS], "change_id", outcome=F.lit("INVALID")
    )
    columns = ("change_id", "outcome", "phone", "stored_profile_id")
    resolved_df = output_tables[SUBMISSION_OUTCOMES].select(*columns)
    return resolved_df.unionByName(invalid_df, allowMissingColumns=True)

"""Candidate and application feeds. Unmatched lookups yield nulls instead of dropping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import (
    any_not_null,
    named,
    coalesce_empty_array,
    collect_sorted_set,
)
from hireloom.functions.text import trim_to_null
from hireloom.model.tables import (
    APPLICATIONS,
    OPENINGS,
    PROFILES,
    RATINGS,
    Tables,
    get_master_records,
)
from hireloom.operators.frames import select_columns, union_with_label
from hireloom.operators.joins import balanced_join, lookup
from hireloom.operators.links import collect_linked_values
from hireloom.sources.database import DeclaredTables


def _aggregate_applied_openings(tables: Tables) -> DataFrame:
    """Collect sorted sets of opening codes, labels and required document types per profile.

    Applications are deduplicated first, so the aggregation state for a profile is bounded by the
    size of its output row.
    """
    departments = get_master_records(tables, "department")
    documents = get_master_records(tables, "document")
    required_documents = collect_linked_values(
        departments, "document_ids", documents, "name", by="id"
    )
    openings = select_columns(
        lookup(
            tables[OPENINGS],
            "client_department_id",
            required_documents,
            "linked",
            by="owner_id",
        ),
        openings_id="id",
        code="opening_id",
        label=F.concat(F.col("opening_id").cast("string"), F.lit("-"), "job_title"),
        documents="linked",
    )
    profile_openings = (
        tables[APPLICATIONS]
        .select("profiles_database_id", "openings_id")
        .dropna()
        .distinct()
    )
    array_aggs = named(
        opening_codes=collect_sorted_set("code"),
        opening_labels=collect_sorted_set("label"),
        document_types=F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("documents")))
        ),
    )
    enriched = balanced_join(profile_openings, openings, "openings_id", "inner")
    return enriched.groupBy("profiles_database_id").agg(*array_aggs)


def candidate_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each profile with its vendor, location, openings applied to and required documents."""
    tables = DeclaredTables(spark, source)
    vendor_columns = {
        "vendor_name": "name",
        "vendor_airtable_id": "airtable_id",
        "vendor_email": "poc_mail_id",
    }
    array_columns = ("opening_codes", "opening_labels", "document_types")
    profiles = (
        tables[PROFILES]
        .transform(
            lookup,
            "id",
            _aggregate_applied_openings(tables),
            *array_columns,
            by="profiles_database_id",
        )
        .transform(
            lookup,
            "location_id",
            get_master_records(tables, "location"),
            location_name="name",
        )
        .transform(
            lookup, "vendors_id", get_master_records(tables, "vendor"), **vendor_columns
        )
    )
    return select_columns(
        profiles,
        "id",
        "candidate_id",
        "candidate_name",
        "notice_period",
        "cv_link",
        "location_name",
        *vendor_columns,
        **{name: coalesce_empty_array(name) for name in array_columns},
    )


def application_list(spark: SparkSession, source: str) -> DataFrame:
    """List every application with its candidate, the candidate's location and its opening."""
    tables = DeclaredTables(spark, source)
    candidate_columns = (
        "candidate_id",
        "candidate_name",
        "notice_period",
        "location_id",
    )
    return (
        tables[APPLICATIONS]
        .select("id", "status", "created_at", "profiles_database_id", "openings_id")
        .transform(lookup, "profiles_database_id", tables[PROFILES], *candidate_columns)
        .transform(
            lookup,
            "location_id",
            get_master_records(tables, "location"),
            location_name="name",
        )
        .transform(lookup, "openings_id", tables[OPENINGS], "opening_id", "job_title")
        .drop("profiles_database_id", "openings_id", "location_id")
        .withColumnsRenamed(
            {
                "id": "application_id",
                "candidate_id": "candidate_code",
                "opening_id": "opening_code",
            }
        )
    )


def application_violations(spark: SparkSession, source: str) -> DataFrame:
    """List compliance violations from applications and skill violations from their ratings."""
    tables = DeclaredTables(spark, source)
    applications = tables[APPLICATIONS]
    compliance_violations = select_columns(
        applications,
        "profiles_database_id",
        source_id="id",
        application_id="id",
        subject=trim_to_null("compliance_violations"),
        detail=trim_to_null("compliance_violations_remarks"),
    ).filter(any_not_null("subject", "detail"))

    flagged_ratings = select_columns(
        tables[RATINGS],
        "skill_id",
        source_id=F.col("id").cast("string"),
        link="application_id",
        detail=trim_to_null("skills_violation_justification"),
    ).filter(any_not_null("detail"))
    application_keys = select_columns(
        applications, "profiles_database_id", link="airtable_id", application_id="id"
    )
    skill_violations = (
        balanced_join(flagged_ratings, application_keys, "link", "inner")
        .transform(
            lookup,
            "skill_id",
            get_master_records(tables, "skill"),
            subject=trim_to_null("name"),
        )
        .drop("link", "skill_id")
    )

    violations = union_with_label(
        "violation_type",
        {"compliance": compliance_violations, "skill": skill_violations},
    )
    return lookup(
        violations, "profiles_database_id", tables[PROFILES], "candidate_name"
    ).select(
        "violation_type",
        "source_id",
        "application_id",
        "candidate_name",
        "subject",
        "detail",
    )

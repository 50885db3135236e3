"""Schema changes that need no join: new columns, views, arrays and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.json_text import is_json, json_object, json_string
from hireloom.functions.text import split_list
from hireloom.model.tables import (
    APPLICATIONS,
    INTERVIEW_ROUNDS,
    MASTERS,
    ROOMS,
    SCREENINGS,
    Tables,
    get_master_records,
)
from hireloom.operators.frames import (
    add_missing_columns,
    unpivot_columns,
    select_columns,
    union_with_label,
)
from hireloom.sources.database import Database, DeclaredTables
from hireloom.sources.release import StepOutput, run_step

COLUMN_REPORT = "review_column_report"
APPLICATIONS_VIEW = "applications_compat"
ROOMS_VIEW = "rooms_compat"
SIGN_IN_FLAG = "vendor_microsoft_mail_exception"

# Column names and types required for compliance, review and pre-assessment data.
VIOLATION_COLUMNS = {
    "compliance_violations": "string",
    "compliance_violations_remarks": "string",
}
PRE_ASSESSMENT_COLUMNS = {
    "pre_assessing_done": "boolean",
    "pre_assessor_name": "string",
    "pre_assessing_remarks": "string",
}
REVIEW_COLUMNS = {
    APPLICATIONS: {
        "status_config_id": "string",
        **PRE_ASSESSMENT_COLUMNS,
        **VIOLATION_COLUMNS,
    },
    SCREENINGS: {
        "status_config_id": "string",
        **PRE_ASSESSMENT_COLUMNS,
        "review_request_status": "string",
        "review_request_comments": "string",
        "review_requested_by": "string",
        "review_done_by": "string",
        "review_request_date": "date",
        "review_action_date": "date",
        "source": "string",
    },
}
_REVIEW_DEFAULTS = {"source": "screenings"}

# Interview round -> (time column, optional meeting link column) in the applications table.
_INTERVIEW_COLUMNS = {
    "pre_l1": ("pre_l1_date_and_time", None),
    "l1": ("client_l1_screening_at", "client_l1_meeting_link"),
    "l2": ("client_l2_screening_at", "client_l2_meeting_link"),
    "l3": ("client_l3_screening_at", "client_l3_meeting_link"),
}

# View name -> (source table, mapping of stored column names to API names).
_VIEWS = {
    APPLICATIONS_VIEW: (
        APPLICATIONS,
        {"openings_id": "opening_id", "profiles_database_id": "candidate_profile_id"},
    ),
    ROOMS_VIEW: (ROOMS, {"room_name": "name"}),
}


def _review_columns_step(tables: Tables, out: StepOutput) -> None:
    for table, required_columns in REVIEW_COLUMNS.items():
        out.write(
            table,
            add_missing_columns(tables[table], required_columns, _REVIEW_DEFAULTS),
        )
    reports = {}
    for table, required_columns in REVIEW_COLUMNS.items():
        dtypes = dict(out[table].dtypes)
        column_stats = {
            column: {
                "data_type": F.lit(dtypes[column]),
                "added": F.lit(column not in tables[table].columns),
                "total_rows": F.count("*"),
                "filled_rows": F.count(column),
            }
            for column in required_columns
        }
        reports[table] = out[table].select(unpivot_columns("column_name", column_stats))
    out.write(COLUMN_REPORT, union_with_label("table_name", reports))


def add_review_columns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add missing review columns to applications and screenings; existing columns are unchanged.

    Returns each review column's written type, whether it was added, and its total and non-null
    row counts.
    """
    return run_step(spark, source, target, _review_columns_step)[COLUMN_REPORT]


def _sign_in_flag_step(tables: Tables, out: StepOutput) -> None:
    default = F.when(F.col("kind") == "vendor", False)
    masters_with_flag = add_missing_columns(
        tables[MASTERS], {SIGN_IN_FLAG: "boolean"}, {SIGN_IN_FLAG: default}
    )
    out.write(MASTERS, masters_with_flag)


def add_vendor_sign_in_flag(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add the single sign-on exemption flag to vendors, defaulting to false.

    An existing flag column is left unchanged. Returns each vendor with its flag.
    """
    published = run_step(spark, source, target, _sign_in_flag_step)
    return get_master_records(published, "vendor").select("id", "name", SIGN_IN_FLAG)


def interview_rounds(applications: DataFrame) -> DataFrame:
    """Return one row per application and scheduled interview round."""
    interviews = {
        round_type: {
            "scheduled_at": time_column,
            "meeting_link": link_column or F.lit(None).cast("string"),
        }
        for round_type, (time_column, link_column) in _INTERVIEW_COLUMNS.items()
    }
    application_id = F.col("id").alias("application_id")
    unpivoted = applications.select(
        application_id, unpivot_columns("round_type", interviews)
    )
    return unpivoted.filter("scheduled_at IS NOT NULL")


def _unpivot_step(tables: Tables, out: StepOutput) -> None:
    wide_columns = [
        column for pair in _INTERVIEW_COLUMNS.values() for column in pair if column
    ]
    out.write(INTERVIEW_ROUNDS, interview_rounds(tables[APPLICATIONS]))
    out.write(APPLICATIONS, tables[APPLICATIONS].drop(*wide_columns))


def unpivot_interview_rounds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Move the wide interview columns of applications into a rounds table, and return it."""
    return run_step(spark, source, target, _unpivot_step)[INTERVIEW_ROUNDS]


def pack_screening_reports(spark: SparkSession, source: str) -> DataFrame:
    """Serialise each screening's non-null report columns into one JSON document.

    The question-wise assessment is embedded as raw JSON to preserve its number formatting,
    nested nulls and duplicate keys.
    """
    text_columns = ("post_screening_report", "screening_report_link")
    numeric_columns = (
        "interview_breadth_rating",
        "interview_depth_rating",
        "overall_coverage_pct",
    )
    json_column = "question_wise_assessment"
    json_fields = {
        **{column: json_string(column) for column in text_columns},
        **{column: F.col(column).cast("string") for column in numeric_columns},
        json_column: F.when(is_json(json_column), F.col(json_column)).otherwise(
            json_string(json_column)
        ),
    }
    field_names = (
        F.when(F.isnotnull(column), column) for column in sorted(json_fields)
    )
    return select_columns(
        DeclaredTables(spark, source)[SCREENINGS],
        "id",
        members=F.array_compact(F.array(*field_names)),
        report_json=json_object(json_fields),
    )


def split_vendor_emails(spark: SparkSession, source: str) -> DataFrame:
    """Split each vendor's free-text list of additional contact emails into an array."""
    return select_columns(
        get_master_records(DeclaredTables(spark, source), "vendor"),
        "id",
        "name",
        "poc_mail_id",
        additional_emails=split_list("additional_poc_mail_ids"),
    )


def create_compat_views(tables: Tables) -> dict[str, DataFrame]:
    """Register ``applications_compat`` and ``rooms_compat``, exposing all columns by API name."""
    views = {}
    for view, (table, renames) in _VIEWS.items():
        # The first migration copies a column to its API name; drop the copy to avoid a duplicate.
        views[view] = tables[table].drop(*renames.values()).withColumnsRenamed(renames)
        views[view].createOrReplaceTempView(view)
    return views


def application_compat_view(spark: SparkSession, source: str) -> DataFrame:
    """Create the compatibility views and return the main columns of the applications view."""
    return create_compat_views(Database(spark, source))[APPLICATIONS_VIEW].select(
        "id",
        "airtable_id",
        "opening_id",
        "candidate_profile_id",
        "vendor_id",
        "status",
        "created_at",
    )

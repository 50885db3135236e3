"""Archive, drop and restore legacy columns, and create validated backups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.errors import IntegrityError
from hireloom.functions.columns import all_not_null, named
from hireloom.model.constraints import UniqueKey
from hireloom.model.rules import RATING_RANGES
from hireloom.model.tables import (
    APPLICATIONS,
    PROFILES,
    RATINGS,
    SCHEMAS,
    SCREENINGS,
    Tables,
)
from hireloom.operators.comparison import find_missing_or_changed_rows
from hireloom.operators.constraints import find_duplicate_keys
from hireloom.operators.counts import count_non_null, count_rows
from hireloom.operators.frames import unpivot_columns, select_columns, union_with_label
from hireloom.operators.joins import lookup, disable_broadcast
from hireloom.sources.release import StepOutput, run_step

ARCHIVE_COUNTS = "archive_counts"
RESTORE_OUTCOMES = "restore_outcomes"
RATINGS_BACKUP = f"backup_{RATINGS}"
BACKUP_CHECKS = "backup_checks"
BACKUP_STATUS = "backup_status"

# Columns that are not part of the final schema.
LEGACY_COLUMNS = {
    PROFILES: (
        "candidate_cost",
        "bench_type",
        "candidate_type",
        "recruitment_notes",
        "tech_self_rating",
        "comments",
        "screening_report",
    ),
    APPLICATIONS: (
        "update_airtable",
        "pre_l1_transcript",
        "screening_report_link",
        "post_screening_report",
        "transcript",
        "form_filled_by",
    ),
    SCREENINGS: (
        "candidate_name",
        "skill",
        "cv_link",
        "candidate_profile_id",
        "screener_assigned",
        "ai_interview_link",
        "screener_evaluation_report",
        "test_date",
        "legacy_date",
        "slotkey",
    ),
}


def archive_name(table: str) -> str:
    """Return the name of the archive table for a table's legacy columns."""
    return f"{table}_legacy_archive"


def _get_legacy_columns(df: DataFrame, table: str) -> list[str]:
    return [column for column in LEGACY_COLUMNS[table] if column in df.columns]


def write_archives(tables: Tables, out: StepOutput) -> None:
    """Archive the legacy columns of each table that has no archive yet, then validate all archives.

    The release fails unless each archive, new or existing, contains every row's legacy values.
    """
    legacy_columns = {
        table: _get_legacy_columns(tables[table], table) for table in LEGACY_COLUMNS
    }
    for table, columns in legacy_columns.items():
        if archive_name(table) not in tables:
            out.write(
                archive_name(table), tables[table].select("id", "airtable_id", *columns)
            )
    for table, columns in legacy_columns.items():
        if columns:
            unarchived = find_missing_or_changed_rows(
                tables[table], out[archive_name(table)], columns
            )
            out.require_empty(unarchived, f"the archive lacks legacy values of {table}")


def drop_legacy_columns(tables: Tables) -> dict[str, DataFrame]:
    """Return profiles, applications and screenings without their legacy columns."""
    return {
        table: tables[table].drop(*columns) for table, columns in LEGACY_COLUMNS.items()
    }


def _cleanup_step(tables: Tables, out: StepOutput) -> None:
    out.write_all(drop_legacy_columns(tables))
    write_archives(tables, out)
    archives = {table: out[archive_name(table)] for table in LEGACY_COLUMNS}
    archived_columns = {
        table: _get_legacy_columns(df, table) for table, df in archives.items()
    }
    non_null_counts = count_non_null(archives, archived_columns).withColumnRenamed(
        "total_rows", "archive_rows"
    )
    remaining_counts = count_rows(out, LEGACY_COLUMNS).withColumnRenamed(
        "total_rows", "remaining_rows"
    )
    out.write(ARCHIVE_COUNTS, non_null_counts.join(remaining_counts, "table_name"))


def legacy_column_cleanup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive and drop the legacy columns of profiles, applications and screenings.

    Existing archives are not overwritten. Nothing is published unless the archives contain every
    dropped value. Returns the row count and non-null count of each archived column.
    """
    return run_step(spark, source, target, _cleanup_step)[ARCHIVE_COUNTS]


def _restore_legacy_columns(
    live: DataFrame, archive: DataFrame, table: str
) -> DataFrame:
    """Join missing legacy columns back onto the live table, cast to their declared types."""
    schema = StructType.fromDDL(SCHEMAS[table])
    missing_columns = [
        name for name in LEGACY_COLUMNS[table] if name not in live.columns
    ]
    restored_columns = {
        name: F.col(name).cast(schema[name].dataType) for name in missing_columns
    }
    return lookup(live, "id", disable_broadcast(archive), **restored_columns)


def _restore_outcomes(live: DataFrame, archive: DataFrame) -> DataFrame:
    join_sides = select_columns(live, "id", live=F.lit(True)), select_columns(
        archive, "id", archived=F.lit(True)
    )
    outcome = F.when(F.isnull("live"), "gone").when(
        F.isnull("archived"), "not_archived"
    )
    return select_columns(
        join_sides[0].join(join_sides[1], "id", "full"),
        "id",
        outcome=outcome.otherwise("restored"),
    )


def _restore_step(tables: Tables, out: StepOutput) -> None:
    if missing := [
        name for name in map(archive_name, LEGACY_COLUMNS) if name not in tables
    ]:
        raise IntegrityError(f"there is no {' and no '.join(missing)}")
    for name in map(archive_name, LEGACY_COLUMNS):
        duplicate_ids = find_duplicate_keys(tables, UniqueKey("id", name, ("id",)))
        out.require_empty(duplicate_ids, f"{name} repeats ids")
    out.wait()
    outcomes = {}
    for table in LEGACY_COLUMNS:
        live = tables[table]
        archive = tables[archive_name(table)]
        out.write(table, _restore_legacy_columns(live, archive, table))
        outcomes[table] = _restore_outcomes(live, archive)
    out.write(RESTORE_OUTCOMES, union_with_label("table_name", outcomes))


def restore_legacy_columns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restore dropped legacy columns from their archives, even if the tables have since changed.

    Rows inserted after archiving get nulls, and deleted rows stay deleted. Nothing is written if
    an archive is missing or has duplicate ids. Returns each live or archived id with an outcome of
    ``restored``, ``not_archived`` or ``gone``.
    """
    return run_step(spark, source, target, _restore_step)[RESTORE_OUTCOMES]


def _count_key_violations(
    df: DataFrame, key_columns: Sequence[str], nulls_allowed: bool
) -> DataFrame:
    row_count = F.col("count")
    key_not_null = all_not_null(*key_columns)
    is_violation = F.when(key_not_null, row_count > 1).otherwise(not nulls_allowed)
    totals = named(
        rows_checked=F.sum(row_count), violations=F.sum(F.when(is_violation, row_count))
    )
    return df.groupBy(*key_columns).count().agg(*totals).fillna(0)


def check_ratings(ratings: DataFrame) -> DataFrame:
    """Count the rows that violate each key and range ``rule`` of the ratings table."""
    key_checks = {
        "primary_key": _count_key_violations(ratings, ["id"], nulls_allowed=False),
        "candidate_skill_unique": _count_key_violations(
            ratings, ["candidate_id", "skill_id"], nulls_allowed=True
        ),
    }
    range_checks = {
        f"{check.column}_range": {
            "rows_checked": F.count("*"),
            "violations": F.count_if(~F.expr(check.condition)),
        }
        for check in RATING_RANGES
    }
    results = union_with_label("rule", key_checks).unionByName(
        ratings.select(unpivot_columns("rule", range_checks))
    )
    return results.withColumn("passed", F.col("violations") == 0)


def _backup_step(tables: Tables, out: StepOutput) -> None:
    if RATINGS_BACKUP in tables:
        raise FileExistsError(f"{RATINGS_BACKUP} already exists")
    backup = out.save(RATINGS_BACKUP, tables[RATINGS])
    checks = out.save(BACKUP_CHECKS, check_ratings(backup))
    status = select_columns(
        checks, table_name=F.lit(RATINGS_BACKUP), verified=F.bool_and("passed")
    )
    out.write(BACKUP_STATUS, status)


def backup_skill_ratings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Back up the skill ratings and validate the written copy against the key and range rules.

    Fails if the backup already exists. Invalid rows remain in the backup, but it is marked as
    verified only if there are none. Returns the result of each rule.
    """
    return run_step(spark, source, target, _backup_step)[BACKUP_CHECKS]

"""Load raw upstream records and file exports into typed tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.casts import parse_amount, parse_date, parse_flag
from hireloom.functions.ids import deterministic_uuid
from hireloom.functions.text import is_blank
from hireloom.functions.times import DEFAULT_RUN_TIME
from hireloom.jobs.sync.feeds import PROFILE_FEED
from hireloom.model.rules import REQUIRED_COLUMNS
from hireloom.model.tables import CHANGES, PROFILES, SCREENINGS, Tables
from hireloom.operators.frames import append_rows, select_columns, union_with_label
from hireloom.operators.joins import without
from hireloom.sources.exports import FORMATS, export_table, load_table
from hireloom.sources.feed import filter_changes, decode
from hireloom.sources.release import StepOutput, run_step

TYPED_CHANGES = "profile_changes"
QUARANTINED_CHANGES = "profile_changes_quarantine"
INSERTED_PROFILES = "inserted_profiles"
LOADED_EXPORTS = "loaded_exports"
QUARANTINED_EXPORTS = "loaded_exports_quarantine"

_COLUMN_PARSERS = {
    "ctc_lpa": parse_amount,
    "last_working_day": parse_date,
    "is_resigned": parse_flag,
}
_FLAG_DEFAULTS = {"is_resigned": False, "is_draft": False}


def parse_profile_changes(changes: DataFrame) -> DataFrame:
    """Parse and deduplicate profile changes, keeping the payload only for rows with ``errors``."""
    record = F.col("record")
    parsed_columns = {
        name: parse(record[name]) for name, parse in _COLUMN_PARSERS.items()
    }
    parse_errors = (
        F.when(~is_blank(record[name]) & parsed_columns[name].isNull(), name)
        for name in sorted(parsed_columns)
    )
    errors = F.array_compact(F.array(F.when(record.isNull(), "payload"), *parse_errors))
    decoded = decode(
        filter_changes(changes, PROFILES),
        ["candidate_id", "candidate_name", *parsed_columns],
    )
    return select_columns(
        decoded,
        "change_id",
        "airtable_id",
        "record.candidate_id",
        "record.candidate_name",
        **parsed_columns,
        errors=errors,
        payload=F.when(F.size(errors) > 0, F.col("payload")),
    ).distinct()


def _load_changes_step(tables: Tables, out: StepOutput) -> None:
    parsed = parse_profile_changes(tables[CHANGES])
    out.write(
        TYPED_CHANGES, parsed.filter("size(errors) = 0").drop("errors", "payload")
    )
    out.write(QUARANTINED_CHANGES, parsed.filter("size(errors) > 0"))


def load_profile_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the feed's profile records into typed columns.

    A record with a malformed payload or an unparseable field is quarantined with its raw payload.
    Returns all records; unparseable fields are null and listed in ``errors``.
    """
    published = run_step(spark, source, target, _load_changes_step)
    valid_changes = published[TYPED_CHANGES].withColumn(
        "errors", F.array().cast("array<string>")
    )
    return valid_changes.unionByName(published[QUARANTINED_CHANGES].drop("payload"))


def build_new_profiles(tables: Tables, run_time: datetime) -> DataFrame:
    """Build a row for each upstream profile not yet stored, from its first parseable change."""
    unmatched_changes = without(
        filter_changes(tables[CHANGES], PROFILES),
        "airtable_id",
        tables[PROFILES],
        by="airtable_id",
    )
    change = F.struct(
        "record", "modified_at", F.json_object_keys("payload").alias("given")
    )
    first_changes = (
        decode(unmatched_changes, [*PROFILE_FEED.columns, *_FLAG_DEFAULTS])
        .filter("record IS NOT NULL")
        .groupBy("airtable_id")
        .agg(F.min_by(change, "change_id").alias("change"))
        .select("airtable_id", "change.*")
    )
    flags = {
        flag: F.when(
            F.array_contains("given", flag), parse_flag(f"record.{flag}")
        ).otherwise(default)
        for flag, default in _FLAG_DEFAULTS.items()
    }
    return select_columns(
        first_changes,
        "airtable_id",
        id=deterministic_uuid(PROFILES, "airtable_id"),
        **{column: f"record.{column}" for column in PROFILE_FEED.columns},
        **flags,
        created_at=F.lit(run_time),
        updated_at="modified_at",
    )


def _insert_step(tables: Tables, out: StepOutput, run_time: datetime) -> None:
    inserted = out.save(INSERTED_PROFILES, build_new_profiles(tables, run_time))
    out.write(PROFILES, append_rows(tables[PROFILES], inserted))


def insert_with_defaults(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append the upstream profiles that are not stored yet, and return them.

    A flag missing from the payload gets its default value; an explicit null is preserved.
    """
    published = run_step(
        spark, source, target, partial(_insert_step, run_time=run_time)
    )
    return published[INSERTED_PROFILES].select(
        "airtable_id",
        "id",
        "candidate_id",
        "candidate_name",
        *_FLAG_DEFAULTS,
        "created_at",
    )


def _export_step(tables: Tables, out: StepOutput) -> None:
    screenings = tables[SCREENINGS]
    paths = {
        file_format: f"{out.folder}/exports/{file_format}" for file_format in FORMATS
    }
    for file_format, path in paths.items():
        out.submit(partial(export_table, screenings, path, file_format))
    out.wait()
    load_export = partial(
        load_table, screenings.sparkSession, required=REQUIRED_COLUMNS[SCREENINGS]
    )
    futures = {
        file_format: out.submit(
            partial(load_export, path, screenings.schema, file_format)
        )
        for file_format, path in paths.items()
    }
    rows = {
        file_format: future.result().rows for file_format, future in futures.items()
    }
    rejects = {
        file_format: future.result().rejects for file_format, future in futures.items()
    }
    out.write(LOADED_EXPORTS, union_with_label("file_format", rows))
    out.write(QUARANTINED_EXPORTS, union_with_label("file_format", rejects))


def load_table_exports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Round-trip the screenings table through Parquet, CSV, TSV and JSON exports.

    Exports are read with the table's schema, without inference; records that cannot be cast or lack
    a key are quarantined. Returns, per format, the columns most prone to corruption in text formats.
    """
    return run_step(spark, source, target, _export_step)[LOADED_EXPORTS].select(
        "file_format",
        "id",
        "scheduled_at",
        "slot_key",
        "status",
        "transcript",
        "question_wise_assessment",
        "overall_coverage_pct",
        "created_at",
    )

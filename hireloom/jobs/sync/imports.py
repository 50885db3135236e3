"""Audit a folder of table exports from an external system and import it as a typed database."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.errors import UnreadableExportError
from hireloom.functions.times import DEFAULT_RUN_TIME
from hireloom.model.rules import REQUIRED_COLUMNS
from hireloom.model.tables import SCHEMAS, declared_schema, primary_key
from hireloom.operators.frames import (
    add_missing_columns,
    select_columns,
    union_all,
    union_with_label,
)
from hireloom.sources import files
from hireloom.sources.database import Database
from hireloom.sources.exports import (
    FORMATS,
    GZIP_SUFFIX,
    CheckResult,
    LoadResult,
    check_table,
    load_table,
)
from hireloom.sources.release import StepOutput, run_step

IMPORT_REPORT = "import_report"
IMPORT_QUARANTINE = "import_quarantine"
AUDIT_REPORT = "export_audit_report"
AUDIT_FINDINGS = "export_audit_findings"

_TEXT_FORMATS_BY_EXTENSION = {
    "csv": "csv",
    "tsv": "tsv",
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
}
_FORMATS_BY_EXTENSION = {"parquet": "parquet"} | {
    extension + compression_suffix: file_format
    for extension, file_format in _TEXT_FORMATS_BY_EXTENSION.items()
    for compression_suffix in ("", GZIP_SUFFIX)
}
_SCHEMA_MISMATCH_COLUMNS = dict.fromkeys(
    ("omitted_columns", "undeclared_columns"), "array<string>"
)


class ExportEntry(NamedTuple):
    """An exported file or folder, with the table and format inferred from its name."""

    name: str
    table: str | None
    file_format: str | None

    @property
    def unknown(self) -> str | None:
        """The reason to skip this entry, or None if its table and format are recognized."""
        if self.table is None:
            return "unknown_table"
        return None if self.file_format in FORMATS else "unknown_format"


def list_exports(spark: SparkSession, folder: str) -> list[ExportEntry]:
    """List the folder's entries, excluding hidden ones whose names start with ``_`` or ``.``."""
    entries = []
    for name in files.children(spark, folder):
        table, _, extension = name.partition(".")
        if not name.startswith(("_", ".")):
            entries.append(
                ExportEntry(
                    name,
                    table if table in SCHEMAS else None,
                    _FORMATS_BY_EXTENSION.get(extension),
                )
            )
    if not entries:
        raise FileNotFoundError(f"{folder} holds no export")
    return entries


def _build_report_row(
    entry: ExportEntry, counts: DataFrame, skip_reason: str | None = None
) -> DataFrame:
    columns = ("export_name", "table_name", "file_format", "skipped")
    metadata = zip(columns, (*entry, skip_reason), strict=True)
    return counts.select(
        *(F.lit(value).cast("string").alias(name) for name, value in metadata), "*"
    )


def _null_counts(spark: SparkSession, *columns: str) -> DataFrame:
    return add_missing_columns(
        spark.range(1).drop("id"),
        dict.fromkeys(columns, "bigint") | _SCHEMA_MISMATCH_COLUMNS,
    )


def _import_step(source: Database, out: StepOutput, run_time: datetime) -> None:
    spark = source.spark
    entries = list_exports(source.spark, source.folder)
    known_entries = [entry for entry in entries if not entry.unknown]
    if not known_entries:
        raise FileNotFoundError(f"{source.folder} holds no export of a declared table")
    if len({entry.table for entry in known_entries}) < len(known_entries):
        raise ValueError(
            f"{source.folder} holds more than one export of the same table"
        )
    timestamp_defaults = dict.fromkeys(("created_at", "updated_at"), F.lit(run_time))

    def load_export(name: str, table: str, file_format: str) -> LoadResult:
        path = f"{source.folder}/{name}"
        schema = declared_schema(table)
        return load_table(
            spark,
            path,
            schema,
            file_format,
            REQUIRED_COLUMNS[table],
            timestamp_defaults,
        )

    futures = {
        entry: out.submit(partial(load_export, *entry)) for entry in known_entries
    }
    null_counts = _null_counts(spark, "loaded_records", "quarantined_records")
    reports = [
        _build_report_row(entry, null_counts, entry.unknown)
        for entry in entries
        if entry.unknown
    ]
    rejects = {}
    for entry, future in futures.items():
        rows, rejects[entry.table], counts = future.result()
        out.write(entry.table, rows)
        reports.append(_build_report_row(entry, counts))
    out.write(IMPORT_QUARANTINE, union_with_label("table_name", rejects))
    out.write(IMPORT_REPORT, union_all(reports))


def import_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Import a folder of table exports from an external system as a typed database.

    Each file or folder named after a declared table is loaded by column name. Supported extensions
    are ``.parquet`` and, optionally followed by ``.gz``, ``.csv``, ``.tsv``, ``.json``, ``.jsonl``
    and ``.ndjson``. Omitted ``created_at`` and ``updated_at`` default to ``run_time``, and
    undeclared columns are dropped. Conversions must be lossless: a record that lacks a key or does
    not match the schema's types is quarantined with its raw values. Returns one report row per
    folder entry, with its counts and unmatched columns or the reason it was ``skipped``.
    """
    return run_step(spark, source, target, partial(_import_step, run_time=run_time))[
        IMPORT_REPORT
    ]


def _audit(spark: SparkSession, folder: str, entry: ExportEntry) -> CheckResult:
    skip_reason = entry.unknown
    if not skip_reason:
        schema = declared_schema(entry.table)
        required_columns = REQUIRED_COLUMNS[entry.table]
        key = ["id"] if "id" in schema.names else primary_key(entry.table)
        path = f"{folder}/{entry.name}"
        try:
            findings, counts = check_table(
                spark, path, schema, entry.file_format, key, required_columns
            )
            return CheckResult(findings, _build_report_row(entry, counts))
        except UnreadableExportError:
            skip_reason = "unreadable_export"
    null_counts = _null_counts(spark, "records", "findings", "refused_records")
    null_string = F.lit(None).cast("string")
    finding = {
        "row_id": null_string,
        "column_name": null_string,
        "finding": F.lit(skip_reason),
    }
    counts = null_counts.withColumn("findings", F.lit(1).cast("bigint"))
    return CheckResult(
        select_columns(null_counts, **finding, spelling=null_string),
        _build_report_row(entry, counts, skip_reason),
    )


def _audit_step(source: Database, out: StepOutput) -> None:
    audit_entry = partial(_audit, source.spark, source.folder)
    entries = list_exports(source.spark, source.folder)
    futures = {entry.name: out.submit(partial(audit_entry, entry)) for entry in entries}
    findings = {name: future.result().findings for name, future in futures.items()}
    out.write(AUDIT_FINDINGS, union_with_label("export_name", findings))
    out.write(
        AUDIT_REPORT, union_all(future.result().report for future in futures.values())
    )


def audit_exports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report the values that casting would alter and the exports that an import would skip.

    A value is flagged as ``out_of_range``, ``rounded``, ``number_as_text`` (JSON),
    ``incomplete_time``, ``undeclared_member`` or ``unreadable``; a whole record can also be
    ``unreadable``. An export is skipped with the reason ``unknown_table``, ``unknown_format`` or
    ``unreadable_export``. Returns the findings and publishes them with a report on every export in
    the folder.
    """
    return run_step(spark, source, target, _audit_step)[AUDIT_FINDINGS]

"""Lossless writing, validation and loading of table exports as Parquet, CSV, TSV or JSON Lines.

In CSV and TSV, an empty cell is null and a quoted empty cell is an empty string. Timestamps keep
their offset and microseconds. Arrays and structs are written as JSON. Text formats may be gzipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NullType, StructField, StructType

from hireloom.errors import UnreadableExportError
from hireloom.functions import json_text
from hireloom.functions.columns import named
from hireloom.functions.conversions import (
    ConversionIssue,
    convert_json_value,
    convert_text,
    convert_typed_value,
)
from hireloom.functions.text import is_blank
from hireloom.operators.frames import select_columns
from hireloom.sources.delimited import read_delimited
from hireloom.sources.scratch import materialize

FORMATS = ("parquet", "csv", "tsv", "json")
EXPORT_FILE_ROWS = 100_000
GZIP_SUFFIX = ".gz"

# Loading preserves the raw text of a number in a string column, so only a check reports it.
# Loading also parses integers only from plain digits, even though other notations are lossless.
REJECTED_FINDINGS = ~ConversionIssue.NUMBER_AS_TEXT
REPORTED_FINDINGS = ~ConversionIssue.NOT_PLAIN_DIGITS

_SEPARATORS = {"csv": ",", "tsv": "\t"}
_DELIMITED_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark error conditions for files that are corrupt or in the wrong format.
_FILE_ERRORS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "CANNOT_MERGE_SCHEMAS",
    "PARQUET_TYPE_",
    "UNABLE_TO_INFER_SCHEMA",
)


class LoadResult(NamedTuple):
    """An export's typed ``rows``, and its ``rejects`` with ``errors``, ``reasons`` and ``record``.

    The single-row ``report`` counts both and lists the omitted and undeclared columns.
    """

    rows: DataFrame
    rejects: DataFrame
    report: DataFrame


class CheckResult(NamedTuple):
    """An export's validation ``findings``, each with ``row_id``, ``column_name`` and ``spelling``.

    The single-row ``report`` counts the ``records``, the ``findings`` and the records that a load
    would reject, and lists the omitted and undeclared columns.
    """

    findings: DataFrame
    report: DataFrame


class _ParsedExport(NamedTuple):
    """A parsed export, with expressions for each column's converted value and raw text.

    ``records`` holds the raw ``record``, its ``given`` column names and a ``malformed`` flag.
    """

    records: DataFrame
    converted: Mapping[str, Column]
    spellings: Mapping[str, Column]


def export_table(
    rows: DataFrame, path: str, file_format: str, file_rows: int = EXPORT_FILE_ROWS
) -> None:
    """Write the rows to a new directory, with at most ``file_rows`` records per file.

    Text formats are gzipped if the path ends in ``.gz``.
    """
    _validate_format(file_format)
    compression = "gzip" if path.endswith(GZIP_SUFFIX) else "none"
    options = {
        **json_text.MICROSECOND_TIMESTAMP_OPTIONS,
        "maxRecordsPerFile": file_rows,
        "compression": compression,
    }
    if file_format == "parquet":
        rows.write.parquet(path)
    elif file_format == "json":
        rows.write.options(**options, ignoreNullFields=False).json(path)
    else:
        nested_columns = [field.name for field in rows.schema if _is_nested(field)]
        flat_df = rows.withColumns(
            {
                name: F.to_json(name, json_text.MICROSECOND_TIMESTAMP_OPTIONS)
                for name in nested_columns
            }
        )
        flat_df.write.options(
            **_DELIMITED_OPTIONS, **options, sep=_SEPARATORS[file_format]
        ).csv(path)


def load_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    required: Sequence[str] = (),
    defaults: Mapping[str, Column] | None = None,
) -> LoadResult:
    """Load an export with an explicit schema, matching columns by name and inferring no types.

    A record is rejected if it is malformed, lacks a ``required`` value, or has a cell that cannot
    be cast losslessly. ``errors`` then holds ``record`` or the names of the invalid columns, and
    ``reasons`` the cause of each. An omitted column takes its default or null, whereas an explicit
    null stays null. Raises `UnreadableExportError` if the files themselves are corrupt.
    """
    with _translate_read_errors(path):
        validated_df, _ = _read_and_validate(spark, path, schema, file_format, required)
        values = {name: _cell_column(name)["value"] for name in schema.names}
        for name in values.keys() & (defaults or {}).keys():
            is_present = F.array_contains("given", name)
            values[name] = F.when(is_present, values[name]).otherwise(defaults[name])
        is_rejected = F.size("faults") > 0
        typed_row = F.struct(*named(**values))
        raw_record = F.when(is_rejected, F.col("record"))
        parsed_df = materialize(
            select_columns(
                validated_df, "faults", "unmatched", row=typed_row, record=raw_record
            )
        )
    valid_df = parsed_df.filter(~is_rejected)
    rejected_df = parsed_df.filter(is_rejected)
    counts = {
        "loaded_records": F.count_if(~is_rejected),
        "quarantined_records": F.count_if(is_rejected),
    }
    return LoadResult(
        valid_df.select("row.*"),
        select_columns(
            rejected_df, errors="faults.name", reasons="faults.reason", record="record"
        ),
        _build_report(parsed_df, **counts),
    )


def check_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    key_columns: Sequence[str],
    required: Sequence[str] = (),
) -> CheckResult:
    """Report every cell of an export that cannot be cast losslessly to its declared type.

    ``row_id`` is the record's ``key_columns`` as a string, and ``spelling`` is the cell's raw text
    (text formats only). A malformed record yields one ``unreadable`` finding, with a null column
    name and the raw record as its ``spelling``.
    """
    with _translate_read_errors(path):
        validated_df, raw_values = _read_and_validate(
            spark, path, schema, file_format, required
        )

        def build_finding(
            column_name: str | None, name: Column, raw_value: Column
        ) -> Column:
            fields = named(
                column_name=F.lit(column_name).cast("string"),
                finding=name,
                spelling=raw_value,
            )
            return F.when(name.isNotNull(), F.struct(*fields))

        cell_findings = (
            build_finding(
                name,
                REPORTED_FINDINGS.first_in(_cell_column(name)["findings"]),
                raw_values[name],
            )
            for name in schema.names
        )
        record_finding = build_finding(None, F.lit("unreadable"), F.col("record"))
        key_parts = (
            F.coalesce(raw_values[name], _cell_column(name)["value"].cast("string"))
            for name in key_columns
        )
        key_parts = F.array_compact(F.array(*key_parts))
        row_id = F.when(
            (F.size("found") > 0) & (F.size(key_parts) > 0),
            F.array_join(key_parts, "|"),
        )
        validated_df = validated_df.withColumn(
            "found", _collect_unless_malformed(record_finding, *cell_findings)
        )
        is_rejected = F.size("faults") > 0
        checked_df = materialize(
            select_columns(
                validated_df, "found", "unmatched", row_id=row_id, refused=is_rejected
            )
        )
    counts = {
        "records": F.count("*"),
        "findings": F.coalesce(F.sum(F.size("found")), F.lit(0)),
        "refused_records": F.count_if("refused"),
    }
    return CheckResult(
        checked_df.select("row_id", F.inline("found")),
        _build_report(checked_df, **counts),
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType)


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; choose one of {FORMATS}")


@contextmanager
def _translate_read_errors(path: str) -> Iterator[None]:
    """Raise `UnreadableExportError` for corrupt files; let cluster failures propagate unchanged."""
    try:
        yield
    except (AnalysisException, Py4JJavaError) as error:
        if any(condition in str(error) for condition in _FILE_ERRORS):
            raise UnreadableExportError(
                f"the files of {path} cannot be read"
            ) from error
        raise


def _cell_column(name: str) -> Column:
    return F.col(f"`cell {name}`")


def _collect_unless_malformed(record_issue: Column, *cell_issues: Column) -> Column:
    issues = F.when(F.col("malformed"), F.array(record_issue)).otherwise(
        F.array(*cell_issues)
    )
    return F.array_compact(issues)


def _read_and_validate(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    required: Sequence[str],
) -> tuple[DataFrame, Mapping[str, Column]]:
    """Return the validated records and an expression for each column's raw text.

    Each record has its converted cells (see `_cell_column`), its validation errors in ``faults``,
    and its omitted and undeclared column names in ``unmatched``.
    """
    _validate_format(file_format)
    if file_format in _SEPARATORS:
        export = _read_delimited(spark, path, schema, _SEPARATORS[file_format])
    else:
        export = (_read_json if file_format == "json" else _read_parquet)(
            spark, path, schema
        )

    def build_error(name: str, reason: Column) -> Column:
        return F.when(
            reason.isNotNull(), F.struct(*named(name=F.lit(name), reason=reason))
        )

    def get_rejection_reason(name: str) -> Column:
        missing_reason = F.when(
            _cell_column(name)["value"].isNull() & (name in required), "missing"
        )
        return F.coalesce(
            REJECTED_FINDINGS.first_in(_cell_column(name)["findings"]), missing_reason
        )

    cell_errors = (
        build_error(name, get_rejection_reason(name)) for name in schema.names
    )
    declared_columns = F.lit(schema.names)
    schema_diff = named(
        omitted=F.array_except(declared_columns, "given"),
        undeclared=F.array_except("given", declared_columns),
    )
    validated_df = export.records.withColumns(
        {f"cell {name}": cell for name, cell in export.converted.items()}
    ).withColumns(
        {
            "faults": _collect_unless_malformed(
                build_error("record", F.lit("unreadable")), *cell_errors
            ),
            "unmatched": F.struct(*schema_diff),
        }
    )
    return validated_df, export.spellings


def _build_report(validated_df: DataFrame, **counts: Column) -> DataFrame:
    def collect_column_names(field_name: str) -> Column:
        return F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(f"unmatched.{field_name}")))
        )

    return select_columns(
        validated_df,
        **counts,
        omitted_columns=collect_column_names("omitted"),
        undeclared_columns=collect_column_names("undeclared"),
    )


def _read_json(spark: SparkSession, path: str, schema: StructType) -> _ParsedExport:
    lines_df = spark.read.text(path).filter(~is_blank("value"))
    marked_json = F.when(F.is_valid_utf8("value"), json_text.mark_numbers("value"))
    records_df = select_columns(
        lines_df.withColumn(
            "members", F.explode_outer(F.array(json_text.parse_json_map(marked_json)))
        ),
        "members",
        record=F.make_valid_utf8("value"),
        given=F.map_keys("members"),
        malformed=F.isnull("members"),
    )
    cells = {name: F.col("members")[name] for name in schema.names}
    converted = {
        field.name: convert_json_value(cells[field.name], field.dataType)
        for field in schema
    }
    return _ParsedExport(
        records_df,
        converted,
        {name: json_text.unmark_numbers(c) for name, c in cells.items()},
    )


def _read_delimited(
    spark: SparkSession, path: str, schema: StructType, separator: str
) -> _ParsedExport:
    header, parsed_df = read_delimited(spark, path, separator)
    header_array = F.lit(header).cast("array<string>")
    records_df = select_columns(
        parsed_df.withColumn("cells", F.explode_outer(F.array("cells"))),
        "cells",
        record=F.coalesce(
            F.to_json(F.map_from_arrays(header_array, "cells")), "record"
        ),
        given=header_array,
        malformed=F.isnull("cells"),
    )
    cells = {
        name: (
            F.get("cells", header.index(name))
            if name in header
            else F.lit(None).cast("string")
        )
        for name in schema.names
    }
    converted = {
        field.name: convert_text(cells[field.name], field.dataType) for field in schema
    }
    return _ParsedExport(records_df, converted, cells)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> _ParsedExport:
    raw_df = spark.read.parquet(path, mergeSchema=True)
    records_df = select_columns(
        select_columns(raw_df, cells=F.struct("*")),
        "cells",
        record=F.to_json("cells", json_text.MICROSECOND_TIMESTAMP_OPTIONS),
        given=F.lit(raw_df.columns),
        malformed=F.lit(False),
    )
    cells = {
        field.name: (F.col("cells")[field.name], field.dataType)
        for field in raw_df.schema
    }
    null_cell = F.lit(None), NullType()
    converted = {
        f.name: convert_typed_value(*cells.get(f.name, null_cell), f.dataType)
        for f in schema
    }
    return _ParsedExport(
        records_df, converted, dict.fromkeys(schema.names, F.lit(None).cast("string"))
    )

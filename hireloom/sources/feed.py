"""Decoding of the upstream change data capture (CDC) feed.

Each change carries a full version of one record as a JSON payload. The feed can contain duplicate
deliveries, out-of-order versions and occasional truncated payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.json_text import is_json_object, parse_object

UNREADABLE = "unreadable_payload"


def version_order() -> Column:
    """Return the sort key for a record's versions: modification time, then arrival order."""
    return F.struct("modified_at", "change_id")


def filter_changes(changes_df: DataFrame, *source_tables: str) -> DataFrame:
    """Filter the changes to the given upstream tables."""
    return changes_df.filter(F.col("source_table").isin(*source_tables))


def decode(
    changes_df: DataFrame,
    string_fields: Sequence[str],
    array_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse the payload's ``string_fields`` and ``array_fields`` into a ``record`` struct column.

    ``record`` is null where the payload is not a complete JSON object.
    """
    field_types = {
        **dict.fromkeys(string_fields, "string"),
        **dict.fromkeys(array_fields, "array<string>"),
    }
    # Use explode to parse only once: the optimizer would inline a projection into later filters.
    return changes_df.withColumn(
        "record", F.explode(F.array(parse_object("payload", field_types)))
    )


def decode_valid_changes(
    changes_df: DataFrame,
    string_fields: Sequence[str],
    array_fields: Sequence[str] = (),
) -> DataFrame:
    """Return the changes with a valid payload, replacing it with the decoded ``record``."""
    return (
        decode(changes_df, string_fields, array_fields)
        .filter("record IS NOT NULL")
        .drop("payload")
    )


def unreadable(changes_df: DataFrame) -> DataFrame:
    """Return the distinct changes whose payload is not a complete JSON object, with a ``reason``."""
    malformed_df = changes_df.filter(~is_json_object("payload"))
    return malformed_df.distinct().withColumn("reason", F.lit(UNREADABLE))


def set_by(column: str) -> str:
    """Return the name of the column tracking the `version_order` of the latest non-null value."""
    return f"{column}_set_by"


def latest_versions(
    changes_df: DataFrame,
    columns: Sequence[str] = ("record",),
    forward_fill_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest ``change_id``, ``modified_at`` and ``columns`` for each ``airtable_id``.

    Columns in ``forward_fill_columns`` take their latest non-null value. ``first_modified_at`` is
    the timestamp of the record's earliest version. Results for subsets of a feed can be unioned
    and passed in again to get the result for the full feed.
    """
    if "first_modified_at" not in changes_df.columns:
        set_by_columns = {
            set_by(name): F.when(F.isnotnull(name), version_order())
            for name in forward_fill_columns
        }
        changes_df = changes_df.withColumns(
            {"first_modified_at": F.col("modified_at"), **set_by_columns}
        )
    overwrite_columns = [name for name in columns if name not in forward_fill_columns]
    version = F.struct("change_id", "modified_at", *overwrite_columns)
    return (
        changes_df.groupBy("airtable_id")
        .agg(
            F.max_by(version, version_order()).alias("version"),
            F.min("first_modified_at").alias("first_modified_at"),
            *(
                F.max_by(name, set_by(name)).alias(name)
                for name in forward_fill_columns
            ),
            *(F.max(set_by(name)).alias(set_by(name)) for name in forward_fill_columns),
        )
        .select(
            "airtable_id",
            "version.*",
            "first_modified_at",
            *forward_fill_columns,
            *map(set_by, forward_fill_columns),
        )
    )

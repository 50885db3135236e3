"""Upsert versions of upstream records into a table that is unique on ``airtable_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.ids import deterministic_uuid
from hireloom.operators.frames import append_rows
from hireloom.operators.joins import lookup
from hireloom.sources.feed import set_by


def plan_upsert(
    stored: DataFrame,
    versions: DataFrame,
    table: str,
    stamp: Column | None = None,
    sticky_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest ``versions`` to write, each marked as ``inserted`` or ``updated``.

    A version is stale only if the stored row's ``updated_at`` is at least as recent. Each of the
    ``sticky_columns`` keeps its stored value unless a newer version sets it. Each write gets the
    row's ``id`` (derived from ``table`` and the upstream id if the row is new) and an
    ``updated_at``, which is ``stamp`` or by default the version's ``modified_at``.
    """
    stored_row = F.col("_stored")

    def is_newer(modified_at: Column) -> Column:
        return F.coalesce(
            stored_row["updated_at"] < modified_at, modified_at.isNotNull()
        )

    def resolve_sticky_value(name: str) -> Column:
        has_newer_value = is_newer(F.col(set_by(name))["modified_at"])
        return F.when(has_newer_value, F.col(name)).otherwise(stored_row[name])

    stored_fields = F.struct("id", "updated_at", *sticky_columns)
    return (
        lookup(versions, "airtable_id", stored, by="airtable_id", _stored=stored_fields)
        .filter(is_newer(F.col("modified_at")))
        .withColumns(
            {
                **{name: resolve_sticky_value(name) for name in sticky_columns},
                "action": F.when(stored_row.isNull(), "inserted").otherwise("updated"),
                "id": F.coalesce(
                    stored_row["id"], deterministic_uuid(table, "airtable_id")
                ),
                "updated_at": F.col("modified_at") if stamp is None else stamp,
            }
        )
        .drop("_stored", *map(set_by, sticky_columns))
    )


def apply_upsert(
    stored: DataFrame, writes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply the planned writes and return the next version of the table.

    An update sets ``columns`` and ``updated_at`` and preserves everything else. An inserted row
    takes its ``created_at`` from its record's first version. A small set of writes is broadcast,
    so a small feed does not shuffle a large table.
    """
    write_columns = [*columns, "updated_at"]
    updates = writes.filter("action = 'updated'")
    update_row = F.col("_write")
    updated = (
        lookup(stored, "id", updates, _write=F.struct(*write_columns))
        .withColumns(
            {
                name: F.when(update_row.isNull(), F.col(name)).otherwise(
                    update_row[name]
                )
                for name in write_columns
            }
        )
        .drop("_write")
    )
    inserts = writes.filter("action = 'inserted'").select(
        "id",
        "airtable_id",
        *write_columns,
        F.col("first_modified_at").alias("created_at"),
    )
    return append_rows(updated, inserts)


def with_upsert_actions(table: DataFrame, writes: DataFrame) -> DataFrame:
    """Add each row's ``action`` to an upserted table: ``inserted``, ``updated`` or ``kept``."""
    return lookup(table, "id", writes, "action").fillna("kept", subset=["action"])

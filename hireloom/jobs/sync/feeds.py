"""Mappings from each upstream table's change payloads to stored columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.casts import parse_instant, parse_yes_no
from hireloom.functions.columns import as_column
from hireloom.functions.text import trimmed_unless_blank
from hireloom.model.constraints import ReferenceTarget
from hireloom.model.rules import master_reference_target
from hireloom.model.tables import (
    APPLICATIONS,
    OPENINGS,
    PROFILES,
    ROOMS,
    SCREENINGS,
    SLOT_OVERRIDES,
    Tables,
)
from hireloom.operators.joins import lookup
from hireloom.sources.feed import (
    UNREADABLE,
    filter_changes,
    decode,
    latest_versions,
    decode_valid_changes,
    unreadable,
)


class Link(NamedTuple):
    """A foreign key in the payload: a field that holds the upstream id of a parent row."""

    member: str
    parent: ReferenceTarget


@dataclass(frozen=True)
class Feed:
    """Sync configuration for one table.

    ``cells`` maps each column to the parser for the payload field of the same name, and ``links``
    maps each foreign key column to its `Link`. A value that cannot be parsed or resolved becomes
    null; in a ``strict`` feed, the whole change is rejected instead. An empty value sets its column
    to null, unless the feed is strict and the column is listed in ``lasting``.
    """

    table: str
    cells: Mapping[str, Callable[[Column], Column]]
    links: Mapping[str, Link] = field(default_factory=dict)
    strict: bool = False
    lasting: tuple[str, ...] = ()

    @property
    def members(self) -> dict[str, str]:
        """Mapping from each synced column to its source payload field."""
        link_fields = {column: link.member for column, link in self.links.items()}
        return {column: column for column in self.cells} | link_fields

    @property
    def columns(self) -> list[str]:
        """Names of the synced columns."""
        return list(self.members)


def _parse_override_status(status: Column) -> Column:
    return F.when(status.isin("cancelled", "reopened"), status)


OPENING_LINK = Link("opening_link", ReferenceTarget(OPENINGS))
VENDOR_LINK = Link("vendor_link", master_reference_target("vendor"))
_ROOM_LINK = Link("room_link", ReferenceTarget(ROOMS))

PROFILE_FEED = Feed(
    PROFILES,
    dict.fromkeys(
        [
            "candidate_id",
            "candidate_name",
            "candidate_contact",
            "candidate_email",
            "notice_period",
        ],
        as_column,
    ),
)
APPLICATION_FEED = Feed(
    APPLICATIONS,
    {"status": trimmed_unless_blank},
    {
        "profiles_database_id": Link("profile_link", ReferenceTarget(PROFILES)),
        "openings_id": OPENING_LINK,
        "vendor_id": VENDOR_LINK,
    },
)
# Strict, because nulling an invalid timestamp or unknown room would make a slot look available.
SCREENING_FEED = Feed(
    SCREENINGS,
    {"status": trimmed_unless_blank, "scheduled_at": parse_instant},
    {"room_id": _ROOM_LINK},
    strict=True,
)
# For jobs that never overwrite data and can therefore use the valid fields of any change.
LENIENT_SCREENING_FEED = replace(SCREENING_FEED, strict=False)
# An exclusive opening becomes visible to all vendors only on an explicit "no".
OPENING_FEED = Feed(
    OPENINGS,
    {"status": trimmed_unless_blank, "is_exclusive": parse_yes_no},
    strict=True,
    lasting=("is_exclusive",),
)
OVERRIDE_FEED = Feed(
    SLOT_OVERRIDES,
    {"date_time": parse_instant, "status": _parse_override_status},
    {"room_id": _ROOM_LINK},
    strict=True,
)
FEEDS = (PROFILE_FEED, OPENING_FEED, APPLICATION_FEED, SCREENING_FEED, OVERRIDE_FEED)


def with_synced_columns(df: DataFrame, tables: Tables, feed: Feed) -> DataFrame:
    """Add the feed's columns by parsing values and resolving foreign keys from ``record``."""
    for column, (payload_field, parent) in feed.links.items():
        parents = tables[parent.table].filter(parent.where)
        df = lookup(
            df, f"record.{payload_field}", parents, by="airtable_id", **{column: "id"}
        )
    parsed_columns = {
        column: parse(F.col("record")[column]) for column, parse in feed.cells.items()
    }
    return df.withColumns(parsed_columns)


def _validate_changes(tables: Tables, changes: DataFrame, feed: Feed) -> DataFrame:
    """Add the synced columns and ``reason``: the first validation error, or null if valid."""
    field_errors = [
        F.when(
            F.isnotnull(f"record.{payload_field}") & F.isnull(column),
            f"invalid_{payload_field}",
        )
        for column, payload_field in feed.members.items()
    ]
    parsed = with_synced_columns(
        decode(changes, list(feed.members.values())), tables, feed
    )
    return parsed.withColumn(
        "reason", F.coalesce(F.when(F.isnull("record"), UNREADABLE), *field_errors)
    )


def get_latest_versions(tables: Tables, changes: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest accepted version of each record in the feed, with its synced columns."""
    changes = filter_changes(changes, feed.table)
    if feed.strict:
        accepted = _validate_changes(tables, changes, feed).filter("reason IS NULL")
        return latest_versions(accepted, ["record", *feed.columns], feed.lasting)
    latest = latest_versions(decode_valid_changes(changes, list(feed.members.values())))
    return with_synced_columns(latest, tables, feed)


def get_rejected_changes(tables: Tables, changes: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's rejected changes, deduplicated, with their payload and ``reason``."""
    changes = filter_changes(changes, feed.table)
    if not feed.strict:
        return unreadable(changes)
    rejected = _validate_changes(tables, changes, feed).filter("reason IS NOT NULL")
    return rejected.select(*changes.columns, "reason").distinct()

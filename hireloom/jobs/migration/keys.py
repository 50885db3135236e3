"""Replace upstream links and natural keys with surrogate keys."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import all_not_null, named
from hireloom.jobs.sync.feeds import (
    APPLICATION_FEED,
    LENIENT_SCREENING_FEED,
    Feed,
    get_latest_versions,
)
from hireloom.model.constraints import ForeignKey
from hireloom.model.rules import LOGICAL_REFERENCES
from hireloom.model.tables import (
    APPLICATIONS,
    CHANGES,
    DEPARTMENT_DOCUMENTS,
    OPENING_LOCATIONS,
    OPENINGS,
    PROFILES,
    ROOM_VENDORS,
    ROOMS,
    VENDOR_OPENINGS,
    Tables,
    get_master_records,
    primary_key,
)
from hireloom.operators.frames import (
    unpivot_columns,
    select_columns,
    union_all,
    union_with_label,
)
from hireloom.operators.joins import lookup, semi_join
from hireloom.operators.links import build_natural_key_lookup, resolve_link_list
from hireloom.operators.sieves import transform_matching_rows
from hireloom.sources.release import StepOutput, run_step

JUNCTION_LINKS = "junction_links"
UNRESOLVED_LINKS = "unresolved_junction_links"
UNKNOWN_DOCUMENTS = "unknown_department_documents"
UNRESOLVED_KEYS = "unresolved_skill_links"
KEY_FILLS = "foreign_key_fills"


class Junction(NamedTuple):
    """A table's link-list column and the kind of master record it references."""

    table: str
    links: str
    kind: str

    def resolve(self, tables: Tables) -> DataFrame:
        """Return each distinct ``owner_id`` and ``link`` pair, with ``target_id`` if resolved."""
        return resolve_link_list(
            tables[self.table], self.links, get_master_records(tables, self.kind)
        )


JUNCTIONS = {
    OPENING_LOCATIONS: Junction(OPENINGS, "location_links", "location"),
    VENDOR_OPENINGS: Junction(OPENINGS, "vendor_links", "vendor"),
    ROOM_VENDORS: Junction(ROOMS, "vendor_links", "vendor"),
}

# Parent table -> the child column that holds its surrogate key.
_SURROGATE_KEY_COLUMNS = {
    PROFILES: "profiles_database_id",
    APPLICATIONS: "applications_id",
    OPENINGS: "openings_id",
}


def build_junction_table(name: str, links: DataFrame) -> DataFrame:
    """Build the named junction table from its resolved links."""
    pairs = links.filter("target_id IS NOT NULL").select("owner_id", "target_id")
    return pairs.distinct().toDF(*primary_key(name))


def write_junctions(tables: Tables, out: StepOutput) -> None:
    """Write each junction table and a report of unresolved links."""
    resolved = {name: junction.resolve(tables) for name, junction in JUNCTIONS.items()}
    links = out.save(JUNCTION_LINKS, union_with_label("junction", resolved))
    out.write(UNRESOLVED_LINKS, links.filter("target_id IS NULL").drop("target_id"))
    for name in JUNCTIONS:
        out.write(
            name, build_junction_table(name, links.filter(F.col("junction") == name))
        )


def build_link_junctions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Explode the link lists of openings and rooms into junction tables of unique key pairs.

    Returns every distinct link with its resolved id, or null if unresolved.
    """
    return run_step(spark, source, target, write_junctions)[JUNCTION_LINKS]


def write_department_documents(tables: Tables, out: StepOutput) -> None:
    """Write the department-document junction table and a report of unknown document ids."""
    departments = get_master_records(tables, "department")
    documents = get_master_records(tables, "document")
    links = resolve_link_list(departments, "document_ids", documents, by="id")
    pairs = links.withColumnsRenamed(
        {"owner_id": "department_id", "link": "document_id"}
    )
    out.write(
        DEPARTMENT_DOCUMENTS, pairs.filter("target_id IS NOT NULL").drop("target_id")
    )
    out.write(UNKNOWN_DOCUMENTS, pairs.filter("target_id IS NULL").drop("target_id"))


def _build_link_report(rows: DataFrame, link: ForeignKey, outcome: Column) -> DataFrame:
    return select_columns(
        rows,
        table_name=F.lit(link.table),
        row_id=F.col("id").cast("string"),
        column_name=F.lit(link.column),
        old_key=F.col(link.column).cast("string"),
        outcome=outcome,
        new_id=_SURROGATE_KEY_COLUMNS[link.parent.table],
    )


def _rekey_step(tables: Tables, out: StepOutput) -> None:
    rekeyed = {link.table: tables[link.table] for link in LOGICAL_REFERENCES}
    unresolved_reports = []
    for link in LOGICAL_REFERENCES:
        surrogate_column = _SURROGATE_KEY_COLUMNS[link.parent.table]
        key_lookup = build_natural_key_lookup(
            tables[link.parent.table], link.parent.column
        )
        resolve = partial(lookup, by="natural_key", **{surrogate_column: "id"})
        rekeyed[link.table] = resolve(
            rekeyed[link.table].drop(surrogate_column), link.column, key_lookup
        )

        child_keys = tables[link.table].select("id", link.column).dropna()
        unresolved = resolve(child_keys, link.column, key_lookup, "owners").filter(
            F.isnull(surrogate_column)
        )
        outcome = F.when(F.isnull("owners"), "unknown").otherwise("ambiguous")
        unresolved_reports.append(_build_link_report(unresolved, link, outcome))
    out.write_all({**rekeyed, UNRESOLVED_KEYS: union_all(unresolved_reports)})


def rekey_skill_links(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Resolve the natural keys on ratings and assessment sessions to surrogate keys.

    A key that matches no parent or multiple parents resolves to null and is reported. The old
    columns are retained until their consumers have migrated. Returns each link's outcome.
    """
    published = run_step(spark, source, target, _rekey_step)
    reports = [published[UNRESOLVED_KEYS]]
    for link in LOGICAL_REFERENCES:
        resolved = published[link.table].filter(
            F.isnotnull(_SURROGATE_KEY_COLUMNS[link.parent.table])
        )
        reports.append(_build_link_report(resolved, link, F.lit("resolved")))
    return union_all(reports)


def foreign_key_fills(tables: Tables, feed: Feed) -> DataFrame:
    """Return each null foreign key in the feed's table with ``outcome`` and any ``new_value``."""
    incomplete = tables[feed.table].filter(~all_not_null(*feed.links))
    changes = semi_join(tables[CHANGES], "airtable_id", incomplete, by="airtable_id")
    latest_versions = get_latest_versions(tables, changes, feed)
    upstream = F.struct("record", *feed.links)
    joined = lookup(
        incomplete, "airtable_id", latest_versions, by="airtable_id", upstream=upstream
    )
    fill_exprs = {
        column: {
            "outcome": F.when(F.isnotnull(column), None)
            .when(F.isnull("upstream"), "no_version")
            .when(F.isnull(f"upstream.record.{link.member}"), "no_link")
            .when(F.isnull(f"upstream.{column}"), "unknown_link")
            .otherwise("filled"),
            "new_value": f"upstream.{column}",
        }
        for column, link in feed.links.items()
    }
    return joined.select("id", unpivot_columns("column_name", fill_exprs)).filter(
        "outcome IS NOT NULL"
    )


def fill_foreign_keys(rows: DataFrame, fills: DataFrame, feed: Feed) -> DataFrame:
    """Fill null foreign keys in ``rows`` with the new values from `foreign_key_fills`."""
    pivot_exprs = {
        f"_new_{column}": F.max(
            F.when(F.col("column_name") == column, F.col("new_value"))
        )
        for column in feed.links
    }
    patch = (
        fills.filter("new_value IS NOT NULL").groupBy("id").agg(*named(**pivot_exprs))
    )
    return (
        lookup(rows, "id", patch, *pivot_exprs)
        .withColumns(
            {column: F.coalesce(column, f"_new_{column}") for column in feed.links}
        )
        .drop(*pivot_exprs)
    )


def write_filled_keys(tables: Tables, out: StepOutput) -> None:
    """Write applications and screenings with null foreign keys filled, plus each key's outcome."""
    feeds = (APPLICATION_FEED, LENIENT_SCREENING_FEED)
    fills_by_table = {feed.table: foreign_key_fills(tables, feed) for feed in feeds}
    fills = out.save(KEY_FILLS, union_with_label("table_name", fills_by_table))
    for feed in feeds:
        table_fills = fills.filter(F.col("table_name") == feed.table)
        apply_fills = partial(fill_foreign_keys, fills=table_fills, feed=feed)
        out.write(
            feed.table,
            transform_matching_rows(tables[feed.table], "id", table_fills, apply_fills),
        )


def backfill_foreign_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fill null profile, opening, vendor and room keys from each row's latest upstream version.

    Non-null keys are never overwritten. Returns each null key with its new value, or the reason
    it could not be filled.
    """
    return run_step(spark, source, target, write_filled_keys)[KEY_FILLS]

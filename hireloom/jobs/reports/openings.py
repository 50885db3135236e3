"""The full opening catalog and the openings visible to each vendor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import coalesce_empty_array, coalesce_false
from hireloom.model.tables import OPENINGS, Tables, select_vendors, get_master_records
from hireloom.operators.joins import lookup, fan_out, repartition_for_fanout
from hireloom.operators.links import collect_linked_values
from hireloom.sources.database import DeclaredTables


def _enrich_openings(tables: Tables) -> DataFrame:
    openings = tables[OPENINGS]
    departments = get_master_records(tables, "department")
    locations = collect_linked_values(
        openings, "location_links", get_master_records(tables, "location"), "name"
    )
    return (
        openings.transform(
            lookup, "client_department_id", departments, department_name="name"
        )
        .transform(lookup, "id", locations, by="owner_id", locations="linked")
        .withColumns(
            {
                "locations": coalesce_empty_array("locations"),
                "is_exclusive": coalesce_false("is_exclusive"),
            }
        )
        .withColumnRenamed("opening_id", "opening_code")
    )


def opening_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List every opening with the names of its client, department and locations."""
    tables = DeclaredTables(spark, source)
    clients = get_master_records(tables, "client")
    return lookup(
        _enrich_openings(tables), "client_id", clients, client_name="name"
    ).select(
        "id",
        "opening_code",
        "job_title",
        "status",
        "job_group",
        "max_ctc_lpa",
        "partner_recruitment_fee_pct",
        "client_name",
        "department_name",
        "locations",
        "is_exclusive",
    )


def visible_openings(
    spark: SparkSession, source: str, *, vendor_ids: Sequence[str] = ()
) -> DataFrame:
    """List the openings visible to each vendor, limiting exclusive ones to their linked vendors."""
    tables = DeclaredTables(spark, source)
    vendors = select_vendors(tables, vendor_ids)
    allowed_vendors = collect_linked_values(
        tables[OPENINGS].filter("is_exclusive"), "vendor_links", vendors, "id"
    )
    openings = lookup(
        _enrich_openings(tables), "id", allowed_vendors, "linked", by="owner_id"
    )
    with_allowlist = openings.withColumn(
        "only_to", F.when(F.col("is_exclusive"), coalesce_empty_array("linked"))
    )
    return fan_out(
        repartition_for_fanout(with_allowlist, "id"), "only_to", vendors, "vendor_id"
    ).select(
        "vendor_id",
        F.col("id").alias("openings_id"),
        "opening_code",
        "job_title",
        "department_name",
        "locations",
        "is_exclusive",
    )

"""Data profiling before and after a migration: counts, cardinality estimates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.sketches import distinct_sketch
from hireloom.model.tables import (
    APPLICATIONS,
    CORE_SCHEMAS,
    OPENINGS,
    PROFILES,
    RATINGS,
    SCREENINGS,
    get_master_records,
)
from hireloom.operators.counts import count_non_null, count_rows
from hireloom.operators.frames import unpivot_columns, select_columns, union_with_label
from hireloom.operators.joins import lookup, semi_join
from hireloom.sources.database import Database, DeclaredTables
from hireloom.sources.scratch import materialize

_KEY_COLUMNS = {
    PROFILES: ("candidate_id", "candidate_contact", "candidate_email"),
    APPLICATIONS: ("profiles_database_id", "openings_id", "vendor_id"),
    SCREENINGS: ("application_id", "slot_key", "event_id"),
    RATINGS: ("candidate_id", "skill_id"),
}


def row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact row count of every core table."""
    return count_rows(DeclaredTables(spark, source), CORE_SCHEMAS)


def column_fill(spark: SparkSession, source: str) -> DataFrame:
    """Count the non-null values of every stored column, in one pass per table.

    An extra row counts the profiles that have any compliance result or edited report.
    """
    database = Database(spark, source)
    tables = {name: database[name] for name in CORE_SCHEMAS}
    report_columns = {"compliance_result", "compliance_summary", "edited_psr"}
    present_columns = [
        column for column in tables[PROFILES].columns if column in report_columns
    ]
    any_report = F.coalesce(*present_columns, F.lit(None))
    tables[PROFILES] = tables[PROFILES].withColumn(
        "any_compliance_or_report", any_report
    )
    return count_non_null(tables, {name: df.columns for name, df in tables.items()})


def approx_key_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of each key column. Only small HLL sketches are shuffled."""
    tables = DeclaredTables(spark, source)
    estimates = {}
    for table, columns in _KEY_COLUMNS.items():
        metrics = {
            column: {
                "filled_rows": F.count(column),
                "approx_distinct": F.hll_sketch_estimate(distinct_sketch(column)),
            }
            for column in columns
        }
        estimates[table] = tables[table].select(unpivot_columns("column_name", metrics))
    return union_with_label("table_name", estimates)


def sample_linked_records(
    spark: SparkSession, source: str, *, size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a random sample of screenings with their linked records for manual review.

    The sample depends only on the seed and the ids, so it is the same before and after a migration.
    """
    tables = DeclaredTables(spark, source)
    columns = (
        "lot",
        "id",
        "scheduled_at",
        "application_id",
        "candidate_id",
        "vendor_id",
    )
    hashed = tables[SCREENINGS].withColumn(
        "lot", F.md5(F.concat(F.lit(f"{seed}:"), "id"))
    )
    top_n = hashed.select(*columns).orderBy("lot", "id").limit(size)
    sorted_rows = F.sort_array(F.collect_list(F.struct(*columns)))
    sample = materialize(top_n.select(F.posexplode(sorted_rows)).select("pos", "col.*"))

    # Filter each parent table to the sampled keys first to avoid shuffling the full table.
    application_columns = ("status", "openings_id", "profiles_database_id")
    applications = tables[APPLICATIONS].select("id", *application_columns)
    applications = materialize(
        semi_join(applications, "id", sample, by="application_id")
    )
    profiles = semi_join(tables[PROFILES], "id", sample, by="candidate_id")
    openings = semi_join(tables[OPENINGS], "id", applications, by="openings_id")
    enriched = (
        sample.transform(lookup, "application_id", applications, *application_columns)
        .transform(lookup, "candidate_id", profiles, "candidate_name")
        .transform(lookup, "openings_id", openings, "job_title")
        .transform(lookup, "vendor_id", get_master_records(tables, "vendor"), "name")
    )
    return select_columns(
        enriched,
        screening_id="id",
        sample_rank=F.col("pos") + 1,
        scheduled_at="scheduled_at",
        application_status="status",
        candidate_name="candidate_name",
        job_title="job_title",
        vendor_name="name",
        same_candidate=F.col("candidate_id") == F.col("profiles_database_id"),
    )

"""Report violations of the target schema's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.model.rules import (
    CHECKS,
    PLANNED_UNIQUE_KEYS,
    REFERENCES,
    UNIQUE_KEYS,
    get_added_references,
)
from hireloom.model.tables import override_tables
from hireloom.operators.constraints import (
    failed_checks,
    orphans,
    find_duplicate_keys,
    check_uniqueness,
)
from hireloom.operators.frames import union_with_label
from hireloom.sources.database import Database, DeclaredTables


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the duplicate values of each planned unique key."""
    tables = DeclaredTables(spark, source)
    duplicates = {
        key.name: find_duplicate_keys(tables, key) for key in PLANNED_UNIQUE_KEYS
    }
    return union_with_label("rule", duplicates)


def uniqueness_report(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each unique key can be enforced and how many rows violate it."""
    return check_uniqueness(DeclaredTables(spark, source), UNIQUE_KEYS)


def check_violations(spark: SparkSession, source: str) -> DataFrame:
    """List every value that violates a not-null, range or allowed-value constraint."""
    return failed_checks(DeclaredTables(spark, source), CHECKS)


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """List every foreign key value, enforced or logical, whose parent row does not exist.

    Junction, interview-round and assessment tables are also checked if a job has built them.
    """
    database = Database(spark, source)
    added_fks = get_added_references(database)
    stored_tables = {fk.table: database[fk.table] for fk in added_fks}
    return orphans(
        override_tables(DeclaredTables(spark, source), stored_tables),
        [*REFERENCES, *added_fks],
    )

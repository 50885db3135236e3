"""Validate unique, check and foreign key constraints over whole tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.casts import format_value
from hireloom.functions.columns import all_not_null, named, coalesce_zero
from hireloom.model.constraints import (
    CheckConstraint,
    ReferenceTarget,
    ForeignKey,
    UniqueKey,
)
from hireloom.model.tables import Tables, row_key
from hireloom.operators.frames import select_columns, union_all, union_with_label
from hireloom.operators.joins import balanced_join

Rule = TypeVar("Rule", CheckConstraint, ForeignKey)


def _group_rules(
    rules: Iterable[Rule], by: Callable[[Rule], str]
) -> dict[str, list[Rule]]:
    groups = defaultdict(list)
    for rule in rules:
        groups[by(rule)].append(rule)
    return groups


def _explode_findings(findings: Iterable[tuple[Column, dict[str, Column]]]) -> Column:
    """Build a generator that emits one row per ``(condition, columns)`` whose condition is true."""
    structs = (
        F.when(condition, F.struct(*named(**columns)))
        for condition, columns in findings
    )
    return F.inline(F.array_compact(F.array(*structs)))


def find_duplicate_keys(tables: Tables, key: UniqueKey) -> DataFrame:
    """Return each duplicated ``key_value`` with its ``row_count`` and the rows' ``lowest_id``."""
    df = tables[key.table].filter(key.where).filter(all_not_null(*key.columns))
    key_parts = (
        format_value(name, df.schema[name].dataType, micros=True)
        for name in key.columns
    )
    return (
        df.groupBy(*key.columns)
        .agg(F.count("*").alias("row_count"), F.min("id").alias("lowest_id"))
        .filter(F.col("row_count") > 1)
        .select(
            F.concat_ws("|", *key_parts).alias("key_value"), "row_count", "lowest_id"
        )
    )


def check_uniqueness(tables: Tables, keys: Sequence[UniqueKey]) -> DataFrame:
    """Return duplicate statistics per key, marking it ``adoptable`` if it has no duplicates."""
    is_checked = F.col("checked")
    group_size = F.col("count")
    metrics = named(
        checked_rows=coalesce_zero(F.sum(F.when(is_checked, group_size))),
        exempt_rows=coalesce_zero(F.sum(F.when(~is_checked, group_size))),
        duplicate_groups=F.count_if(is_checked & (group_size > 1)),
        surplus_rows=coalesce_zero(F.sum(F.when(is_checked, group_size - 1))),
    )
    summaries = {
        key.name: tables[key.table]
        .filter(key.where)
        .groupBy(*key.columns)
        .count()
        .withColumn("checked", all_not_null(*key.columns))
        .agg(*metrics)
        for key in keys
    }
    return union_with_label("rule", summaries).withColumn(
        "adoptable", F.col("duplicate_groups") == 0
    )


def unique_declarations(tables: Tables, keys: Sequence[UniqueKey]) -> DataFrame:
    """Return each key with its table and columns, ``declared`` unique only if it has no duplicates."""
    map_entries = []
    for key in keys:
        definition = named(
            table_name=F.lit(key.table), key_columns=F.lit(list(key.columns))
        )
        map_entries += [F.lit(key.name), F.struct(*definition)]
    report = check_uniqueness(tables, keys).withColumn(
        "key", F.create_map(*map_entries)[F.col("rule")]
    )
    return select_columns(
        report,
        "rule",
        "key.*",
        "duplicate_groups",
        "surplus_rows",
        declared="adoptable",
    )


def failed_checks(tables: Tables, checks: Sequence[CheckConstraint]) -> DataFrame:
    """Return one row per check violation, using one scan of each table and no shuffle."""

    def build_violation(check: CheckConstraint) -> tuple[Column, dict[str, Column]]:
        return ~F.expr(check.condition), {
            "column_name": F.lit(check.column),
            "rule": F.lit(check.rule),
            "bad_value": F.col(check.column).cast("string"),
        }

    violations = {
        table: tables[table]
        .filter(" OR ".join(f"NOT ({check.condition})" for check in table_checks))
        .select(
            row_key(table).alias("row_key"),
            _explode_findings(map(build_violation, table_checks)),
        )
        for table, table_checks in _group_rules(
            checks, lambda check: check.table
        ).items()
    }
    return union_with_label("table_name", violations)


def _collect_foreign_keys(
    tables: Tables, references: Sequence[ForeignKey], parents: Sequence[ReferenceTarget]
) -> DataFrame:
    """Return each non-null foreign key value as a string ``key`` with its ``parent`` index."""

    def format_stack_args(reference: ForeignKey) -> str:
        parent_index = parents.index(reference.parent)
        return (
            f"'{reference.column}', {parent_index}, CAST({reference.column} AS STRING)"
        )

    keys_by_table = {
        table: tables[table].select(
            row_key(table).alias("row_key"),
            F.expr(
                f"stack({len(table_refs)}, {', '.join(map(format_stack_args, table_refs))}) AS (column_name, parent, key)"
            ),
        )
        for table, table_refs in _group_rules(
            references, lambda reference: reference.table
        ).items()
    }
    return union_with_label("table_name", keys_by_table).filter("key IS NOT NULL")


def _collect_parent_keys(
    tables: Tables, parents: Sequence[ReferenceTarget]
) -> DataFrame:
    """Return each parent key value as a string ``key`` with its ``parent`` index."""
    return union_all(
        tables[parent.table]
        .filter(parent.where)
        .selectExpr(
            f"{parent_index} AS parent", f"CAST({parent.column} AS STRING) AS key"
        )
        for parent_index, parent in enumerate(parents)
    )


def _get_distinct_parents(references: Sequence[ForeignKey]) -> list[ReferenceTarget]:
    return list(dict.fromkeys(reference.parent for reference in references))


def orphans(tables: Tables, references: Sequence[ForeignKey]) -> DataFrame:
    """Return one row per non-null foreign key value that has no parent row.

    Uses one anti-join per parent table, so references to small tables need no shuffle.
    """
    orphan_dfs = []
    for group in _group_rules(
        references, lambda reference: reference.parent.table
    ).values():
        parents = _get_distinct_parents(group)
        parent_keys = _collect_parent_keys(tables, parents)
        if any(parent.column != "id" for parent in parents):
            parent_keys = parent_keys.distinct()
        foreign_keys = _collect_foreign_keys(tables, group, parents)
        orphan_dfs.append(
            balanced_join(foreign_keys, parent_keys, ["parent", "key"], "left_anti")
        )
    return select_columns(
        union_all(orphan_dfs), "table_name", "row_key", "column_name", missing_key="key"
    )


def find_new_orphans(
    before: Tables, after: Tables, references: Sequence[ForeignKey]
) -> DataFrame:
    """Return the foreign key values that are orphaned ``after`` a change but were not ``before``."""
    parents = _get_distinct_parents(references)
    key_sets = {}
    for snapshot, tables in (("before", before), ("after", after)):
        foreign_keys = _collect_foreign_keys(tables, references, parents)
        key_sets[f"used_{snapshot}"] = foreign_keys.select("parent", "key")
        key_sets[f"exists_{snapshot}"] = _collect_parent_keys(tables, parents)
    return (
        union_with_label("seen", key_sets)
        .groupBy("parent", "key")
        .agg(*(F.bool_or(F.col("seen") == name).alias(name) for name in key_sets))
        .filter(
            "used_after AND NOT exists_after AND (exists_before OR NOT used_before)"
        )
        .select(F.col("key").alias("missing_key"))
    )

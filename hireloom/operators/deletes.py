"""Propagate a bulk delete through CASCADE, SET NULL and RESTRICT foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import coalesce_false
from hireloom.model.constraints import OnDelete, ForeignKey
from hireloom.model.tables import Tables, primary_key, row_key
from hireloom.operators.frames import select_columns, union_all
from hireloom.operators.joins import lookup, semi_join, without


@dataclass
class DeletePlan:
    """The effects of a delete, which may be applied only if all ``blockers`` are empty.

    ``removed`` holds the deleted rows per table, and ``tables`` the new version of each changed
    table. ``nulled`` and ``blockers`` hold one DataFrame per foreign key, with ``table_name``,
    ``row_key``, ``column_name`` and the ``parent_key`` that the row references.
    """

    removed: dict[str, DataFrame] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    nulled: list[DataFrame] = field(default_factory=list)
    blockers: list[DataFrame] = field(default_factory=list)

    def removed_keys(self, reference: ForeignKey) -> DataFrame:
        """Return the keys, as ``id``, of the deleted rows that the foreign key could reference."""
        parent = reference.parent
        return select_columns(
            self.removed[parent.table].filter(parent.where), id=parent.column
        )


def plan_delete(
    tables: Tables, targets: Mapping[str, DataFrame], references: Sequence[ForeignKey]
) -> DeletePlan:
    """Compute the effects of deleting ``targets``, the rows to delete per table.

    Cascades are fully resolved first, so a row that is itself deleted never blocks the delete.
    """
    plan = DeletePlan()
    cascades = [
        reference for reference in references if reference.on_delete is OnDelete.CASCADE
    ]
    sorter = TopologicalSorter({table: [] for table in targets})
    for reference in cascades:
        sorter.add(reference.table, reference.parent.table)
    for table in sorter.static_order():
        triggered_cascades = [
            reference
            for reference in cascades
            if reference.table == table and reference.parent.table in plan.removed
        ]
        if triggered_cascades or table in targets:
            _remove_rows(
                plan, table, tables[table], targets.get(table), triggered_cascades
            )

    tables_after_cascade = dict(plan.tables)
    for reference in references:
        if reference.parent.table not in plan.removed:
            continue
        if reference.on_delete is OnDelete.RESTRICT:
            child_df = tables_after_cascade.get(
                reference.table, tables[reference.table]
            )
            plan.blockers.append(_find_referencing_rows(plan, child_df, reference))
        elif reference.on_delete is OnDelete.SET_NULL:
            child_df = tables_after_cascade.get(
                reference.table, tables[reference.table]
            )
            plan.nulled.append(_find_referencing_rows(plan, child_df, reference))
            current_df = plan.tables.get(reference.table, child_df)
            deleted_keys = plan.removed_keys(reference)
            plan.tables[reference.table] = _set_null(
                current_df, reference.column, deleted_keys
            )
    return plan


def _remove_rows(
    plan: DeletePlan,
    table: str,
    df: DataFrame,
    targets: DataFrame | None,
    cascades: Sequence[ForeignKey],
) -> None:
    """Delete the targets, then apply each cascade to the remaining rows so none is deleted twice."""
    deleted_dfs = []
    if targets is not None:
        key_columns = list(primary_key(table))
        deleted_dfs.append(targets)
        df = df.join(targets.select(*key_columns), key_columns, "left_anti").select(
            *df.columns
        )
    for reference in cascades:
        deleted_keys = plan.removed_keys(reference)
        deleted_dfs.append(semi_join(df, reference.column, deleted_keys))
        df = without(df, reference.column, deleted_keys)
    plan.removed[table] = union_all(deleted_dfs)
    plan.tables[table] = df


def _find_referencing_rows(
    plan: DeletePlan, child_df: DataFrame, reference: ForeignKey
) -> DataFrame:
    return select_columns(
        semi_join(child_df, reference.column, plan.removed_keys(reference)),
        table_name=F.lit(reference.table),
        row_key=row_key(reference.table),
        column_name=F.lit(reference.column),
        parent_key=reference.column,
    )


def _set_null(child_df: DataFrame, column: str, deleted_keys: DataFrame) -> DataFrame:
    return (
        lookup(child_df, column, deleted_keys, _gone="id")
        .withColumn(column, F.when(F.isnull("_gone"), F.col(column)))
        .drop("_gone")
    )


def find_matching_entries(
    df: DataFrame, column: str, key_field: str, keys: DataFrame
) -> DataFrame:
    """Return the row id and each struct array ``entry`` whose ``key_field`` is an id in ``keys``."""
    return semi_join(
        select_columns(df, "id", entry=F.explode(column)), f"entry.{key_field}", keys
    )


def remove_entries(
    df: DataFrame, column: str, key_field: str, entries: DataFrame
) -> DataFrame:
    """Remove the entries found by `find_matching_entries` from their arrays, preserving order."""
    keys_by_row = entries.groupBy("id").agg(
        F.collect_set(f"entry.{key_field}").alias("_gone")
    )
    remaining_entries = F.filter(
        column,
        lambda entry: ~coalesce_false(F.array_contains("_gone", entry[key_field])),
    )
    return (
        lookup(df, "id", keys_by_row, "_gone")
        .withColumn(column, remaining_entries)
        .drop("_gone")
    )


def propagate_delete(
    tables: Tables, deleted_keys: DataFrame, references: Sequence[ForeignKey]
) -> dict[str, DataFrame]:
    """Return the updated child tables after deleting ``deleted_keys`` from one parent table.

    The child tables must have no children of their own. RESTRICT foreign keys are not checked: the
    caller must choose rows that none of them references.
    """
    updated_tables: dict[str, DataFrame] = {}
    for reference in references:
        child_df = updated_tables.get(reference.table, tables[reference.table])
        if reference.on_delete is OnDelete.CASCADE:
            updated_tables[reference.table] = without(
                child_df, reference.column, deleted_keys
            )
        elif reference.on_delete is OnDelete.SET_NULL:
            updated_tables[reference.table] = _set_null(
                child_df, reference.column, deleted_keys
            )
    return updated_tables

"""Backfill nulls from legacy columns and parent rows without overwriting existing values.

The parent joins run once, on a narrow projection, and produce a patch. The patch is both the change
log and the only DataFrame that the wide table is joined to. A parent's text is shuffled only if a
child row needs it, and a wide row only if it is patched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.casts import format_value
from hireloom.functions.columns import ColumnOrName, any_of, any_not_null, named
from hireloom.model.tables import Tables
from hireloom.operators.frames import (
    add_missing_columns,
    number_as_text,
    unpivot_columns,
    select_columns,
)
from hireloom.operators.joins import lookup, disable_broadcast
from hireloom.operators.links import resolve_names
from hireloom.operators.sieves import lookup_patch_columns, filter_with_bloom_flags
from hireloom.sources.sizes import fits_broadcast


@dataclass(frozen=True)
class FillRule:
    """A rule that fills nulls in the ``target`` column from the first non-null source.

    A source is a column of the same row, or ``table.column`` of a parent row. With a ``directory``,
    the source is free text that is resolved to the id of the record it names. A missing source
    column is treated as null, and a value that cannot be cast to ``data_type`` fills nothing.
    """

    target: str
    sources: Sequence[str]
    data_type: str = "string"
    directory: Callable[[Tables], DataFrame] | None = None

    @property
    def needs_join(self) -> bool:
        """Whether the value comes from a parent row or a directory lookup."""
        return self.directory is not None or any(
            "." in source for source in self.sources
        )


@dataclass(frozen=True)
class BackfillSpec:
    """The backfill configuration for one table.

    ``parents`` maps each parent table to its foreign key column. ``retyped`` columns are converted
    from numbers to strings. ``added`` gives the types of additional new columns, and ``defaults``
    their initial values.
    """

    table: str
    fills: Sequence[FillRule] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    retyped: Sequence[str] = ()
    added: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def targets(self) -> list[str]:
        """The columns whose values may change."""
        return [*self.retyped, *(rule.target for rule in self.fills)]


def _add_backfill_columns(tables: Tables, backfill: BackfillSpec) -> DataFrame:
    column_types = {rule.target: rule.data_type for rule in backfill.fills} | dict(
        backfill.added
    )
    return add_missing_columns(tables[backfill.table], column_types, backfill.defaults)


def _source_alias(source: str) -> str:
    return source.replace(".", "__")


def _with_sources(
    tables: Tables, backfill: BackfillSpec, presence_only: bool = False
) -> DataFrame:
    """Return the table with its parents' source columns and a ``_null_<target>`` flag per target.

    The flags are computed before the joins to avoid shuffling long existing values. With
    ``presence_only``, parent values are not shuffled either: each is reduced to true or null.
    """
    null_flags = {
        f"_null_{rule.target}": F.isnull(rule.target) for rule in backfill.fills
    }
    df = flagged_df = _add_backfill_columns(tables, backfill).withColumns(null_flags)
    sources = {source for rule in backfill.fills for source in rule.sources}
    for parent_table, foreign_key in backfill.parents.items():
        parent_df = tables[parent_table]
        source_columns = {
            _source_alias(f"{parent_table}.{name}"): name
            for name in parent_df.columns
            if f"{parent_table}.{name}" in sources
        }
        if source_columns and presence_only:
            presence_flags = {
                alias: F.when(F.isnotnull(name), True)
                for alias, name in source_columns.items()
            }
            # Spark estimates a narrow projection of a wide table as small, regardless of row count.
            presence_df = select_columns(parent_df, "id", **presence_flags).filter(
                any_not_null(*presence_flags)
            )
            df = lookup(
                df, foreign_key, disable_broadcast(presence_df), *presence_flags
            )
        elif source_columns and fits_broadcast(
            parent_df, "id", *source_columns.values()
        ):
            df = lookup(
                df,
                foreign_key,
                F.broadcast(select_columns(parent_df, "id", **source_columns)),
                *source_columns,
            )
        elif source_columns:
            needed_df = _select_needed_parent_values(
                parent_df,
                source_columns,
                select_columns(flagged_df, *null_flags, id=foreign_key),
                backfill,
            )
            df = lookup(df, foreign_key, disable_broadcast(needed_df), *source_columns)
    return df


def _select_needed_parent_values(
    parent_df: DataFrame,
    source_columns: Mapping[str, str],
    child_df: DataFrame,
    backfill: BackfillSpec,
) -> DataFrame:
    """Select the parent's source columns under their aliases, nulling values no child row needs."""
    needed_flags = {
        f"_needs_{alias}": any_of(
            F.col(f"_null_{rule.target}")
            for rule in backfill.fills
            if alias in map(_source_alias, rule.sources)
        )
        for alias in source_columns
    }
    masked_columns = {
        alias: F.when(F.col(f"_needs_{alias}"), F.col(name))
        for alias, name in source_columns.items()
    }

    def mask_unneeded_values(flagged_df: DataFrame) -> DataFrame:
        return select_columns(flagged_df, "id", **masked_columns).filter(
            any_not_null(*masked_columns)
        )

    return filter_with_bloom_flags(
        parent_df, "id", child_df, mask_unneeded_values, **needed_flags
    )


def _existing_sources(df: DataFrame, rule: FillRule) -> list[ColumnOrName]:
    existing = [name for name in map(_source_alias, rule.sources) if name in df.columns]
    return existing or [F.lit(None).cast(rule.data_type)]


def _coalesce_sources(df: DataFrame, rule: FillRule) -> Column:
    return F.coalesce(*_existing_sources(df, rule))


def plan_backfill(tables: Tables, backfill: BackfillSpec) -> DataFrame:
    """Build the patch: ``id`` and, per target, the new value or null if unchanged.

    ``unfilled`` lists the row's cells that remain null despite a non-null source, each with its
    ``column_name`` and ``source_value``. Rows with no changed or unfilled cells are omitted.
    """
    df = _with_sources(tables, backfill)
    new_values, unfilled = {}, []
    for column in backfill.retyped:
        text = number_as_text(df, column)
        new_values[column] = F.when(text != F.col(column).cast("string"), text)
    source_values = {
        rule.target: _coalesce_sources(df, rule) for rule in backfill.fills
    }
    for rule in backfill.fills:
        candidate = F.when(F.col(f"_null_{rule.target}"), source_values[rule.target])
        value = candidate.try_cast(rule.data_type)
        if rule.directory is not None:
            text = f"_text_{rule.target}"
            match = f"_match_{rule.target}"
            df = df.withColumn(text, candidate)
            df = resolve_names(df, text, rule.directory(tables), into=match)
            value = F.col(match)["id"]
        new_values[rule.target] = value
        unfilled_fields = named(
            column_name=F.lit(rule.target), source_value=candidate.cast("string")
        )
        unfilled.append(
            F.when(candidate.isNotNull() & value.isNull(), F.struct(*unfilled_fields))
        )
    unfilled_array = F.array(*unfilled).cast(
        "array<struct<column_name string, source_value string>>"
    )
    patch = select_columns(
        df, "id", **new_values, unfilled=F.array_compact(unfilled_array)
    )
    return patch.filter(any_not_null(*new_values) | (F.size("unfilled") > 0))


def apply_backfill(
    tables: Tables, backfill: BackfillSpec, patch: DataFrame
) -> DataFrame:
    """Return the table with new columns added and nulls filled, preserving all rows and columns."""
    df = _add_backfill_columns(tables, backfill)
    new_values = {column: number_as_text(df, column) for column in backfill.retyped}
    patch_columns = {}
    for rule in backfill.fills:
        if rule.needs_join:
            patch_columns[f"_new_{rule.target}"] = rule.target
            new_values[rule.target] = F.coalesce(rule.target, f"_new_{rule.target}")
        else:
            source = _coalesce_sources(df, rule).try_cast(rule.data_type)
            new_values[rule.target] = F.coalesce(rule.target, source)
    if not patch_columns:
        return df.withColumns(new_values)
    return (
        lookup_patch_columns(df, patch, **patch_columns)
        .withColumns(new_values)
        .select(*df.columns)
    )


def list_changed_cells(patch: DataFrame) -> DataFrame:
    """Return one row per patched cell: ``id``, ``column_name`` and ``new_value`` as a string."""
    formatted_values = {
        column.name: {"new_value": format_value(column.name, column.dataType)}
        for column in patch.schema
        if column.name not in ("id", "unfilled")
    }
    return patch.select("id", unpivot_columns("column_name", formatted_values)).filter(
        "new_value IS NOT NULL"
    )


def unfilled_cells(patch: DataFrame) -> DataFrame:
    """Return one row per cell left null despite a non-null source, with its ``source_value``."""
    return patch.select("id", F.inline("unfilled"))


def count_patched_cells(backfill: BackfillSpec, patch: DataFrame) -> DataFrame:
    """Count the patch's filled and unfilled cells per target ``column_name``."""
    unfilled_columns = F.col("unfilled.column_name")
    counts = {
        target: {
            "filled_cells": F.count(target),
            "unfilled_cells": F.count_if(F.array_contains(unfilled_columns, target)),
        }
        for target in backfill.targets
    }
    return patch.select(unpivot_columns("column_name", counts))


def count_backfill_gaps(tables: Tables, backfill: BackfillSpec) -> DataFrame:
    """Per target, count all rows, rows with a source, and rows with a source but a null target."""
    df = _with_sources(tables, backfill, presence_only=True)
    counts = {}
    for rule in backfill.fills:
        has_source = any_not_null(*_existing_sources(df, rule))
        counts[rule.target] = {
            "total_rows": F.count("*"),
            "source_rows": F.count_if(has_source),
            "gap_rows": F.count_if(has_source & F.col(f"_null_{rule.target}")),
        }
    return df.select(unpivot_columns("column_name", counts))

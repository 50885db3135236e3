"""Compare and reconcile two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import named, collect_sorted_set
from hireloom.operators.frames import unpivot_columns, select_columns, union_with_label
from hireloom.operators.joins import semi_join


def find_missing_or_changed_rows(
    source_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ``id`` of each source row that is missing in the target or differs in ``columns``.

    Only ids and 64-bit hashes are shuffled, regardless of value size.
    """
    # xxhash64 skips nulls, so each column's null flag is hashed too.
    fingerprint = F.xxhash64(*columns, *map(F.isnull, columns))
    source_hashes, target_hashes = (
        select_columns(df, "id", fingerprint=fingerprint)
        for df in (source_df, target_df)
    )
    return source_hashes.join(target_hashes, ["id", "fingerprint"], "left_anti").select(
        "id"
    )


def reconcile(
    upstream: DataFrame, stored: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per record and mismatched ``field``, with the ``difference`` and both values.

    A record present on only one side is reported with field ``*`` as ``only_upstream`` or
    ``only_stored``. A field mismatch is ``null_upstream``, ``null_stored`` or ``changed``.
    """
    record = F.struct(*fields)
    upstream_records = select_columns(upstream, key, upstream=record)
    stored_records = select_columns(stored, key, stored=record)
    joined = upstream_records.join(stored_records, key, "full")
    stored_struct = F.col("stored")
    upstream_struct = F.col("upstream")
    presence_diff = F.when(stored_struct.isNull(), "only_upstream").when(
        upstream_struct.isNull(), "only_stored"
    )
    null_value = F.lit(None)
    diffs_by_field = {
        "*": _difference_columns(presence_diff, null_value, null_value),
        **{
            name: _compare_values(upstream_struct[name], stored_struct[name])
            for name in fields
        },
    }
    return (
        select_columns(
            joined,
            key,
            unpivot_columns("field", diffs_by_field),
            paired=presence_diff.isNull(),
        )
        .filter("difference IS NOT NULL AND (paired OR field = '*')")
        .drop("paired")
    )


def diff_list_entries(
    upstream: DataFrame, field: str, stored: DataFrame, key: str
) -> DataFrame:
    """Return each ``entry`` present on only one ``side``, for the records in ``upstream``.

    ``upstream`` holds the entries as an array in ``field``, whereas ``stored`` has one row of
    ``key`` and ``entry`` for each, with no limit per key. Null entries are ignored.
    """
    join_keys = [key, "entry"]
    upstream_entries = select_columns(upstream, key, entry=F.explode(field)).dropna()
    stored_entries = semi_join(
        stored.select(*join_keys).dropna().distinct(), key, upstream, by=key
    )
    upstream_only = upstream_entries.join(stored_entries, join_keys, "left_anti")
    stored_only = stored_entries.join(upstream_entries, join_keys, "left_anti")
    return union_with_label("side", {"upstream": upstream_only, "stored": stored_only})


def reconcile_list(
    upstream: DataFrame, field: str, stored: DataFrame, key: str
) -> DataFrame:
    """Like `reconcile` for an array field, aggregating only the output of `diff_list_entries`.

    The difference is ``elements``, with each side showing the entries unique to it, or
    ``repeats_only`` if the arrays differ only by upstream duplicates.
    """
    entries = F.array_compact(field)
    keys_with_duplicates = upstream.filter(
        F.size(entries) > F.size(F.array_distinct(entries))
    ).select(key)
    upstream_only, stored_only = (
        F.array_join(
            collect_sorted_set(F.when(F.col("side") == side, F.col("entry"))), ","
        )
        for side in ("upstream", "stored")
    )
    difference = F.when(F.count("entry") > 0, "elements").otherwise("repeats_only")
    return (
        diff_list_entries(upstream, field, stored, key)
        .unionByName(keys_with_duplicates, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            *named(
                field=F.lit(field),
                **_difference_columns(difference, upstream_only, stored_only),
            )
        )
    )


def _difference_columns(
    difference: Column, upstream: Column, stored: Column
) -> dict[str, Column]:
    return {
        "difference": difference,
        "upstream_value": upstream.cast("string"),
        "stored_value": stored.cast("string"),
    }


def _compare_values(upstream: Column, stored: Column) -> dict[str, Column]:
    difference = (
        F.when(upstream.eqNullSafe(stored), None)
        .when(upstream.isNull(), "null_upstream")
        .when(stored.isNull(), "null_stored")
        .otherwise("changed")
    )
    return _difference_columns(difference, upstream, stored)

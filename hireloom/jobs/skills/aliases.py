"""Resolve skill aliases and remap their references to the root skill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import coalesce_empty_array, sort_key
from hireloom.model.tables import OPENINGS, RATINGS, Tables, get_master_records
from hireloom.operators.frames import select_columns
from hireloom.operators.hierarchy import find_roots
from hireloom.operators.joins import lookup
from hireloom.operators.survivors import (
    deduplicate_by_priority,
    apply_replacement,
    remap_foreign_key,
    with_replacement_map,
)
from hireloom.sources.database import DeclaredTables
from hireloom.sources.release import StepOutput, run_step
from hireloom.sources.scratch import materialize

RATING_MERGES = "skill_rating_merges"
UNRESOLVED_SKILLS = "unresolved_skills"


def resolve_skill_aliases(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every skill to its root skill, flagging cycles and dangling references."""
    skills = get_master_records(DeclaredTables(spark, source), "skill")
    return lookup(find_roots(skills), "root_id", skills, root_name="name").select(
        F.col("id").alias("skill_id"), "outcome", "root_id", "root_name", "depth"
    )


def _replace_skill_aliases(column: str, key_fields: Sequence[str]) -> Column:
    """Remap aliases to root skills in an array of structs, then deduplicate by ``key_fields``."""

    def remap_to_root(entry: Column) -> Column:
        return entry.withField(
            "skill_id", apply_replacement(entry["skill_id"], "_roots")
        )

    def dedup_key(entry: Column) -> Column:
        return sort_key(*(entry[field] for field in key_fields))

    def append_if_new(acc: Column, entry: Column) -> Column:
        seen = F.exists(acc, lambda other: dedup_key(other) == dedup_key(entry))
        is_duplicate = entry["skill_id"].isNotNull() & seen
        return F.when(is_duplicate, acc).otherwise(F.array_append(acc, entry))

    deduplicated = F.aggregate(
        F.transform(column, remap_to_root), F.slice(column, 1, 0), append_if_new
    )
    return F.when(F.isnull("_roots"), F.col(column)).otherwise(deduplicated)


def resolve_opening_skill_aliases(openings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Remap opening requirements and questions to root skills, keeping the first of any duplicates.

    ``aliases`` maps each alias (``loser_id``) to its root skill (``winner_id``).
    """
    skill_ids = F.array_union(
        coalesce_empty_array("required_skills.skill_id"),
        coalesce_empty_array("questions.skill_id"),
    )
    remapped_columns = {
        "required_skills": _replace_skill_aliases("required_skills", ["skill_id"]),
        "questions": _replace_skill_aliases("questions", ["skill_id", "question_id"]),
    }
    return (
        with_replacement_map(openings, skill_ids, aliases, "_roots")
        .withColumns(remapped_columns)
        .drop("_roots")
    )


def _merge_step(tables: Tables, out: StepOutput) -> None:
    roots = find_roots(get_master_records(tables, "skill"))
    unresolved = roots.filter("root_id IS NULL")
    out.write(
        UNRESOLVED_SKILLS, select_columns(unresolved, skill_id="id", outcome="outcome")
    )
    aliases = select_columns(
        roots.filter("outcome = 'alias'"), loser_id="id", winner_id="root_id"
    )
    out.write(OPENINGS, resolve_opening_skill_aliases(tables[OPENINGS], aliases))

    ratings = tables[RATINGS]
    remapped = remap_foreign_key(
        ratings.withColumn("_was", F.col("skill_id")), "skill_id", aliases
    )
    key_columns = ["candidate_id", "skill_id"]
    deduplicated = materialize(
        deduplicate_by_priority(remapped, key_columns, sort_key("created_at", "id"))
    )
    out.write(RATINGS, deduplicated.select(*ratings.columns))
    audit = deduplicated.select(
        *key_columns, "id", "_was", "self_rating", "overall_rating", "source_rows"
    )
    column_renames = {"id": "rating_id", "_was": "original_skill_id"}
    out.write(RATING_MERGES, audit.withColumnsRenamed(column_renames))


def merge_skill_alias_ratings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Remap ratings and opening requirements from alias skills to their root skills.

    Keeps the latest rating per candidate and root skill. Skills whose alias chain has a cycle or a
    dangling reference are left unchanged and reported. Returns each surviving rating with the
    number of source rows merged into it.
    """
    return run_step(spark, source, target, _merge_step)[RATING_MERGES]

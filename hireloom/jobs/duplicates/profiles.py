"""Prune and merge profiles that share a candidate code."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import all_not_null, coalesce_zero, sort_key
from hireloom.model.rules import get_added_references
from hireloom.model.tables import (
    APPLICATION_KEY,
    APPLICATIONS,
    PROFILES,
    RATINGS,
    SCREENINGS,
    Tables,
    override_tables,
)
from hireloom.operators.deletes import propagate_delete
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import balanced_join, lookup, semi_join, without
from hireloom.operators.sieves import sparse_anti_join
from hireloom.operators.survivors import (
    find_duplicate_candidates,
    find_losers,
    propagate_merge,
    priority_with_recency,
    prune_action,
    rank_duplicates,
    remap_foreign_key,
    remap_foreign_key_sparse,
    with_reference_counts,
)
from hireloom.sources.database import DeclaredTables
from hireloom.sources.release import StepOutput, run_step
from hireloom.sources.scratch import materialize

PRUNE_AUDIT = "profile_prune_audit"
MERGE_MAP = "profile_merge_map"
RATING_MOVES = "profile_merge_rating_moves"
NEW_DUPLICATES = "application_keys_made_duplicates"

_DEDUP_KEY = ("candidate_id",)
_RANKING_COLUMNS = ("id", "airtable_id", "candidate_id", "created_at")


def _child_references(tables: Tables) -> dict[str, tuple[DataFrame, str]]:
    return {
        "application_refs": (tables[APPLICATIONS], "profiles_database_id"),
        "screening_refs": (tables[SCREENINGS], "candidate_id"),
    }


def _with_child_counts(tables: Tables) -> DataFrame:
    return with_reference_counts(
        tables[PROFILES].select(*_RANKING_COLUMNS), **_child_references(tables)
    )


def _find_duplicates(tables: Tables) -> DataFrame:
    duplicates = find_duplicate_candidates(
        tables[PROFILES].select(*_RANKING_COLUMNS),
        _DEDUP_KEY,
        **_child_references(tables),
    )
    return find_losers(duplicates, _DEDUP_KEY, _survivor_priority())


def _survivor_priority() -> Column:
    return priority_with_recency("application_refs", "screening_refs")


def _is_referenced() -> Column:
    return F.col("application_refs") + F.col("screening_refs") > 0


def profile_prune_audit(tables: Tables) -> DataFrame:
    """Return every profile with its rank within its candidate code and its prune action."""
    return select_columns(
        rank_duplicates(
            _with_child_counts(tables),
            _DEDUP_KEY,
            _survivor_priority(),
            sized_by=tables[PROFILES],
        ),
        "id",
        "candidate_id",
        "application_refs",
        "screening_refs",
        "keep_rank",
        "group_rows",
        action=prune_action(_is_referenced()),
    )


def find_prunable_profiles(tables: Tables) -> DataFrame:
    """Return the profiles that pruning would delete, avoiding the cost of a full ranking."""
    losers = _find_duplicates(tables).filter(~_is_referenced())
    return select_columns(
        losers, "airtable_id", "candidate_id", "winner_id", id="loser_id"
    )


def drop_profiles(tables: Tables, dropped: DataFrame) -> dict[str, DataFrame]:
    """Delete the profiles in ``dropped`` and propagate the delete to referencing tables."""
    return {
        PROFILES: without(tables[PROFILES], "id", dropped),
        **propagate_delete(tables, dropped, get_added_references(tables, PROFILES)),
    }


def profile_merge_map(tables: Tables) -> DataFrame:
    """Map each losing profile to its winner by id and upstream id, with child row counts."""
    losers = select_columns(
        _find_duplicates(tables),
        "loser_id",
        "winner_id",
        moved_applications="application_refs",
        moved_screenings="screening_refs",
        loser_link="airtable_id",
    )
    return lookup(losers, "winner_id", tables[PROFILES], winner_link="airtable_id")


def plan_rating_moves(ratings: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Return each rating of a losing profile with its ``loser_id`` and a ``kept`` flag.

    The winner keeps one rating per skill: its own if it has one, otherwise the highest id.
    """
    winners = select_columns(
        merge_map, "winner_id", candidate_id="winner_link"
    ).distinct()
    group_members = select_columns(
        merge_map, "winner_id", "loser_id", candidate_id="loser_link"
    ).unionByName(winners, allowMissingColumns=True)
    group_ratings = balanced_join(
        ratings.select("id", "candidate_id", "skill_id"),
        group_members,
        "candidate_id",
        "inner",
    )
    priority = sort_key(F.col("loser_id").isNull(), "id")
    survivors = group_ratings.groupBy("winner_id", "skill_id").agg(
        F.max_by("id", priority).alias("chosen_id")
    )
    loser_ratings = balanced_join(
        group_ratings.filter("loser_id IS NOT NULL"),
        survivors,
        ["winner_id", "skill_id"],
    )
    return select_columns(
        loser_ratings, "id", "loser_id", kept=F.col("id") == F.col("chosen_id")
    )


def merge_profiles(
    tables: Tables, merge_map: DataFrame, rating_moves: DataFrame
) -> dict[str, DataFrame]:
    """Delete the losing profiles and remap their child rows to the winners."""
    upstream_id_map = select_columns(
        merge_map, loser_id="loser_link", winner_id="winner_link"
    )
    surviving_ratings = sparse_anti_join(
        tables[RATINGS], "id", rating_moves.filter("NOT kept")
    )
    merged = {
        PROFILES: sparse_anti_join(tables[PROFILES], "id", merge_map, by="loser_id"),
        APPLICATIONS: remap_foreign_key_sparse(
            tables[APPLICATIONS], "profiles_database_id", merge_map
        ),
        SCREENINGS: remap_foreign_key_sparse(
            tables[SCREENINGS], "candidate_id", merge_map
        ),
        RATINGS: remap_foreign_key_sparse(
            surviving_ratings, "candidate_id", upstream_id_map
        ),
    }
    added_references = get_added_references(tables, PROFILES)
    return merged | propagate_merge(
        override_tables(tables, merged), merge_map, added_references
    )


def _find_new_duplicate_keys(
    applications: DataFrame, merge_map: DataFrame
) -> DataFrame:
    """Return the application keys on which rows of different profiles collide after the merge."""
    key_counts = (
        applications.groupBy(*APPLICATION_KEY)
        .count()
        .filter(all_not_null(*APPLICATION_KEY))
    )
    return (
        remap_foreign_key(key_counts, "profiles_database_id", merge_map)
        .groupBy(*APPLICATION_KEY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("merged_profiles"))
        .filter("merged_profiles > 1")
    )


def _filter_by_candidate_codes(tables: Tables, codes: Sequence[str]) -> Tables:
    """Return the profiles with the given codes and the child rows that reference them."""
    profiles = tables[PROFILES].filter(F.col("candidate_id").isin(*codes))
    selected_profiles = materialize(profiles.select(*_RANKING_COLUMNS))
    return {
        PROFILES: selected_profiles,
        APPLICATIONS: semi_join(
            tables[APPLICATIONS], "profiles_database_id", selected_profiles
        ),
        SCREENINGS: semi_join(tables[SCREENINGS], "candidate_id", selected_profiles),
    }


def _prune_step(
    tables: Tables, out: StepOutput, codes: Sequence[str] | None = None
) -> None:
    scoped_tables = (
        tables if codes is None else _filter_by_candidate_codes(tables, codes)
    )
    audit = out.save(PRUNE_AUDIT, profile_prune_audit(scoped_tables))
    out.write_all(drop_profiles(tables, audit.filter("action = 'drop'")))


def _merge_step(tables: Tables, out: StepOutput) -> None:
    merge_map = out.save(MERGE_MAP, profile_merge_map(tables))
    out.write(NEW_DUPLICATES, _find_new_duplicate_keys(tables[APPLICATIONS], merge_map))
    rating_moves = out.save(RATING_MOVES, plan_rating_moves(tables[RATINGS], merge_map))
    out.write_all(merge_profiles(tables, merge_map, rating_moves))


def prune_duplicate_profiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the duplicate profiles that no application or screening refers to.

    Per candidate code, the profile with the most applications, then the most screenings, then the
    newest is kept. Returns every profile's reference counts, rank and action.
    """
    return run_step(spark, source, target, _prune_step)[PRUNE_AUDIT]


def prune_profiles_for_codes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    codes: Sequence[str] = ("CD100000", "CD000000"),
) -> DataFrame:
    """Prune duplicate profiles for the given candidate codes only.

    Returns all remaining profiles. Those with one of the given codes include their rank
    before pruning.
    """
    published = run_step(spark, source, target, partial(_prune_step, codes=codes))
    remaining = published[PROFILES].select("id", "candidate_id")
    return lookup(remaining, "id", published[PRUNE_AUDIT], "keep_rank")


def merge_duplicate_profiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge profiles that share a candidate code, making the code unique.

    Applications, screenings and one rating per skill are reassigned to the winner. Applications
    that become duplicates as a result are reported. Returns one row per deleted profile.
    """
    published = run_step(spark, source, target, _merge_step)
    is_kept = F.col("kept")
    rating_counts = (
        published[RATING_MOVES]
        .groupBy("loser_id")
        .agg(F.count_if(is_kept).alias("moved"), F.count_if(~is_kept).alias("dropped"))
    )
    return select_columns(
        published[MERGE_MAP].join(rating_counts, "loser_id", "left"),
        "loser_id",
        "winner_id",
        "moved_applications",
        "moved_screenings",
        moved_ratings=coalesce_zero("moved"),
        dropped_ratings=coalesce_zero("dropped"),
    )


def ratings_stranded_by_prune(spark: SparkSession, source: str) -> DataFrame:
    """List the skill ratings that pruning profiles would orphan.

    Ratings reference profiles by upstream id and do not prevent a profile from being pruned.
    ``survivor_has_skill`` indicates whether the surviving profile has its own rating for the
    skill. If it does not, merging loses less data than pruning.
    """
    tables = DeclaredTables(spark, source)
    pruned = select_columns(
        find_prunable_profiles(tables),
        profile_id="id",
        link="airtable_id",
        candidate_code="candidate_id",
        survivor_id="winner_id",
    ).transform(lookup, "survivor_id", tables[PROFILES], survivor_link="airtable_id")
    ratings = select_columns(
        tables[RATINGS], "skill_id", rating_id="id", link="candidate_id"
    )
    rated_skills = select_columns(
        ratings, "skill_id", survivor_link="link", held=F.lit(True)
    ).distinct()
    orphaned_ratings = balanced_join(ratings, pruned, "link", "inner")
    return select_columns(
        balanced_join(orphaned_ratings, rated_skills, ["survivor_link", "skill_id"]),
        "rating_id",
        "skill_id",
        "profile_id",
        "candidate_code",
        "survivor_id",
        survivor_has_skill=F.col("held").isNotNull(),
    )

"""Candidate ranking: applicant shortlists, pool-wide matching and on-demand ranking jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import named, coalesce_false, coalesce_zero
from hireloom.functions.ids import deterministic_uuid
from hireloom.jobs.skills.mentions import (
    required_skills,
    build_skill_catalog,
    find_skill_mentions,
    extract_opening_skills,
)
from hireloom.model.tables import (
    APPLICATIONS,
    OPENINGS,
    PROFILES,
    RANKING_JOBS,
    RATINGS,
    Tables,
)
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import (
    balanced_join,
    lookup,
    semi_join,
    fan_out,
    repartition_for_fanout,
)
from hireloom.operators.ranking import find_top_matches, rank_pairs, top_n_per_group
from hireloom.sources.database import DeclaredTables
from hireloom.sources.release import StepOutput, run_step
from hireloom.sources.scratch import materialize

RANKING_REQUESTS = "ranking_requests"
RANKING_RESULTS = "ranking_results"


def _join_ratings_to_profiles(tables: Tables, ratings: DataFrame) -> DataFrame:
    profiles = select_columns(
        tables[PROFILES], candidate_id="airtable_id", profile_id="id"
    )
    return balanced_join(ratings, profiles, "candidate_id", "inner")


def shortlist_applicants(
    spark: SparkSession, source: str, *, size: int = 10
) -> DataFrame:
    """Return each opening's top applicants by their screening ratings in its required skills.

    Applicants are ranked by the sum of their ratings, then by the number of rated skills.
    """
    tables = DeclaredTables(spark, source)
    applicants = select_columns(
        tables[APPLICATIONS], "openings_id", profile_id="profiles_database_id"
    )
    skills_to_match = (
        applicants.dropna()
        .distinct()
        .transform(lookup, "profile_id", tables[PROFILES], candidate_id="airtable_id")
        .transform(lookup, "openings_id", tables[OPENINGS], "required_skills")
        .withColumn("skill_id", required_skills())
    )
    ratings = tables[RATINGS].filter("overall_rating BETWEEN 1 AND 5")
    scores = (
        balanced_join(skills_to_match, ratings, ["candidate_id", "skill_id"], "inner")
        .groupBy("openings_id", "profile_id")
        .agg(
            F.count("*").alias("rated_skills"),
            F.sum("overall_rating").alias("rating_sum"),
        )
    )
    sort_order = [F.desc("rating_sum"), F.desc("rated_skills"), F.asc("profile_id")]
    return top_n_per_group(scores, ["openings_id"], sort_order, size).selectExpr(
        "openings_id",
        "profile_id",
        "rank AS shortlist_rank",
        "rated_skills",
        "rating_sum",
    )


def compute_proficiencies(tables: Tables, catalog: DataFrame) -> DataFrame:
    """Return the highest ``proficiency`` (1 to 100) per profile (``item``) and skill (``term``).

    Uses the first valid rating of: the screener's rating (scaled to 100), the pre-screening rating
    (scaled to 75) and the self-rating (scaled to 50). A skill listed without a rating scores 1.
    """

    def scale_rating(
        column: str, min_rating: int, max_rating: int, max_score: int
    ) -> Column:
        return F.when(
            F.col(column).between(min_rating, max_rating),
            F.col(column) * (max_score // max_rating),
        )

    score = F.coalesce(
        scale_rating("overall_rating", 1, 5, max_score=100),
        scale_rating("pre_screening_ai_rating", 0, 5, max_score=75),
        scale_rating("self_rating", 1, 10, max_score=50),
    )
    skill_scores = select_columns(
        tables[RATINGS], "candidate_id", "skill_id", shown=F.greatest(score, F.lit(1))
    )
    return (
        _join_ratings_to_profiles(
            tables, balanced_join(skill_scores, catalog, "skill_id", "inner")
        )
        .groupBy(F.col("profile_id").alias("item"), "term")
        .agg(F.max("shown").alias("proficiency"))
    )


def _compute_idf_weights(
    catalog: DataFrame, proficiencies: DataFrame, pool_size: int
) -> DataFrame:
    """Return an integer inverse document frequency (IDF) ``weight`` for each ``term``."""
    document_frequencies = proficiencies.groupBy("term").count()
    idf = F.log1p(F.lit(pool_size + 1) / (coalesce_zero("count") + 1))
    terms = catalog.select("term").distinct().join(document_frequencies, "term", "left")
    return select_columns(terms, "term", weight=F.ceil(1000 * idf))


class _CandidatePool:
    """All candidate profiles and their IDF-weighted proficiency (``points``) in each skill."""

    def __init__(self, tables: Tables) -> None:
        self.profiles = tables[PROFILES]
        self.catalog = build_skill_catalog(tables)
        proficiencies = materialize(compute_proficiencies(tables, self.catalog))
        self._weights = materialize(
            _compute_idf_weights(self.catalog, proficiencies, self.profiles.count())
        )
        self.offered = balanced_join(proficiencies, self._weights, "term").withColumn(
            "points", F.col("proficiency") * F.col("weight")
        )

    def everyone_for(self, queries: DataFrame) -> DataFrame:
        """Cross join all profile ids (``item``) with a small set of query ids (``query``)."""
        items = repartition_for_fanout(
            select_columns(self.profiles, item="id", only_to=F.lit(None)), "item"
        )
        return fan_out(items, "only_to", queries.select("id"), "query").drop("only_to")

    def publish(
        self,
        out: StepOutput,
        requests: DataFrame,
        query_terms: DataFrame,
        ranked: DataFrame,
    ) -> None:
        """Write each request's status and its results, truncated to the request's ``depth``."""
        query_totals = (
            balanced_join(query_terms, self._weights, "term")
            .groupBy("query")
            .agg(F.sum("weight").alias("demand"), F.count("*").alias("skills"))
        )
        requests = materialize(requests.join(query_totals, "query", "left"))
        matches = balanced_join(materialize(ranked), requests, "query", "inner")
        within_depth = F.coalesce(F.col("rank") <= F.col("depth"), F.lit(True))
        results = select_columns(
            lookup(
                matches.filter(within_depth), "item", self.profiles, "candidate_name"
            ),
            "request_id",
            "openings_id",
            match_rank=F.col("rank").cast("bigint"),
            profile_id="item",
            candidate_name="candidate_name",
            match_score=coalesce_zero(F.col("points") / F.col("demand")),
            matched_skills="shared",
        )
        out.write(RANKING_RESULTS, results)

        aggregates = named(
            ranked=F.count_if(within_depth),
            more=F.bool_or(~within_depth),
            best=F.max("points"),
        )
        status = (
            F.when(F.isnull("skills"), "no_skills_named")
            .when(coalesce_zero("best") == 0, "no_candidates")
            .when(F.col("more"), "cut_at_depth")
            .otherwise("completed")
        )
        requests_with_status = select_columns(
            requests.join(matches.groupBy("query").agg(*aggregates), "query", "left"),
            *requests.drop("query", "demand", "skills").columns,
            status=status,
            wanted_skills=coalesce_zero("skills"),
            ranked_candidates=coalesce_zero("ranked"),
            more_matched=coalesce_false("more"),
        )
        out.write(RANKING_REQUESTS, requests_with_status)


def _opening_ranking_step(
    tables: Tables, out: StepOutput, depth: int, uncut_for: Sequence[str]
) -> None:
    pool = _CandidatePool(tables)
    query_terms = materialize(extract_opening_skills(tables[OPENINGS], pool.catalog))
    unlimited_ids = list(uncut_for)
    # Fetch one extra match to detect whether the results are truncated.
    ranked = find_top_matches(
        query_terms.filter(~F.col("query").isin(unlimited_ids)), pool.offered, depth + 1
    )
    if unlimited_ids:
        pairs = pool.everyone_for(
            tables[OPENINGS].filter(F.col("id").isin(unlimited_ids))
        )
        ranked = ranked.unionByName(rank_pairs(pairs, query_terms, pool.offered))
    requests = select_columns(
        tables[OPENINGS],
        query="id",
        request_id=deterministic_uuid(RANKING_REQUESTS, "id"),
        openings_id="id",
        opening_code="opening_id",
        depth=F.when(~F.col("id").isin(unlimited_ids), depth),
    )
    pool.publish(out, requests, query_terms, ranked)


def rank_candidates_by_description(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    depth: int = 25,
    uncut_for: Sequence[str] = (),
) -> DataFrame:
    """Rank the whole candidate pool, including non-applicants, against each opening.

    Candidates are matched on the opening's required skills and the skills mentioned in its title
    and description, with aliases resolved. ``match_score`` is the candidate's mean proficiency in
    those skills, from 0 to 100, weighted by IDF so that rare skills count more.

    A request row recording the ``depth`` is stored for each opening. Only the top ``depth`` matches
    are kept, and the status is ``cut_at_depth`` if more matched. Openings whose ids are in
    ``uncut_for`` have no depth limit, and every profile is ranked for them.
    """
    if depth < 1:
        raise ValueError("a ranking needs a depth of at least one")
    step = partial(_opening_ranking_step, depth=depth, uncut_for=uncut_for)
    return run_step(spark, source, target, step)[RANKING_RESULTS]


def _requested_ranking_step(tables: Tables, out: StepOutput) -> None:
    pool = _CandidatePool(tables)
    jobs = tables[RANKING_JOBS]
    mentions = find_skill_mentions(
        select_columns(repartition_for_fanout(jobs, "id"), "id", text="jd"),
        pool.catalog,
    )
    query_terms = materialize(select_columns(mentions, "term", query="id").distinct())
    requested_pairs = select_columns(
        jobs, query="id", item=F.explode(F.array_distinct("to_rank"))
    )
    pairs = semi_join(requested_pairs, "item", pool.profiles).unionByName(
        pool.everyone_for(jobs.filter("to_rank IS NULL"))
    )
    requests = select_columns(
        jobs,
        query="id",
        request_id="id",
        openings_id="openings_id",
        depth=F.lit(None).cast("int"),
    )
    pool.publish(
        out, requests, query_terms, rank_pairs(pairs, query_terms, pool.offered)
    )


def process_ranking_jobs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process pending ranking requests, matching on the skills in each one's job description.

    Every existing profile in a request's ``to_rank`` list is ranked once, regardless of score; a
    null list ranks all profiles. Scoring is the same as in `rank_candidates_by_description`.
    """
    return run_step(spark, source, target, _requested_ranking_step)[RANKING_RESULTS]

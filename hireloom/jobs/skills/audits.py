"""Audit screening transcripts for coverage of the opening's skills.

An opening's expected skills are those it requires or mentions, weighted by inverse document
frequency across openings. A skill is covered if the transcript mentions it and probed if it does
so repeatedly. Names are matched literally, so an alias counts as a separate skill. The scores help
prioritize screenings for manual review; they do not replace the stored human ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import named, coalesce_empty_array
from hireloom.functions.text import is_blank
from hireloom.jobs.skills.mentions import (
    find_literal_mentions,
    get_opening_texts,
    required_skills,
)
from hireloom.model.tables import (
    APPLICATIONS,
    CAPTIONS,
    OPENINGS,
    SCREENINGS,
    Tables,
    get_master_records,
)
from hireloom.operators.frames import (
    add_missing_columns,
    select_columns,
    union_with_label,
)
from hireloom.operators.joins import balanced_join, lookup
from hireloom.sources.database import Database, DeclaredTables
from hireloom.sources.release import StepOutput, run_step
from hireloom.sources.scratch import materialize

SCREENER_AUDITS = "screener_audits"
AUDIT_COLUMN = "post_screening_audit_json"

# Minimum number of mentions for a skill to count as probed.
MIN_PROBING_MENTIONS = 3

_AUDIT_FIELDS = (
    "expected",
    "covered",
    "probed",
    "breadth",
    "depth",
    "coverage_pct",
    "audit_report",
)


def get_opening_topics(openings: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the expected skills per opening ``id`` as ``topics``, sorted by descending weight."""
    mentioned = select_columns(
        find_literal_mentions(get_opening_texts(openings), skills), "id.id", "skill_id"
    )
    required = select_columns(openings, "id", skill_id=required_skills())
    expected_skills = materialize(required.unionByName(mentioned).distinct())
    idf = 1 + F.log(F.lit(openings.count()) / F.count("*"))
    weights = expected_skills.groupBy("skill_id").agg(idf.alias("weight"))
    skill_weights = weights.join(
        select_columns(skills, "name", skill_id="id"), "skill_id"
    )
    topics = F.sort_array(
        F.collect_list(F.struct("weight", "name", "skill_id")), asc=False
    )
    weighted_skills = balanced_join(expected_skills, skill_weights, "skill_id", "inner")
    return weighted_skills.groupBy("id").agg(topics.alias("topics"))


def _get_transcripts(tables: Tables) -> DataFrame:
    """Return non-blank transcripts as ``text``, keyed by an ``id`` struct of source and owner."""
    transcripts_by_source = {
        "screening": select_columns(tables[SCREENINGS], owner="id", text="transcript"),
        "application": select_columns(
            tables[APPLICATIONS], owner="id", text="transcript"
        ),
    }
    if CAPTIONS in tables:
        transcripts_by_source["captions"] = select_columns(
            tables[CAPTIONS], owner="screening_id", text="transcript"
        )
    non_blank = union_with_label("source", transcripts_by_source).filter(
        ~is_blank("text")
    )
    return select_columns(non_blank, "text", id=F.struct("source", "owner"))


def _with_transcript_mentions(
    screenings: DataFrame, tables: Tables, skills: DataFrame
) -> DataFrame:
    """Add a ``talk`` struct summarizing each screening's highest-priority transcript.

    The struct holds the ``source``, the mentioned skills (``said``) and the probed skills
    (``repeated``). Mentions are extracted map-side, so transcript text is never shuffled.
    """
    transcripts = _get_transcripts(tables)
    mention_counts = (
        find_literal_mentions(transcripts, skills).groupBy("id", "skill_id").count()
    )
    probed_skill_id = F.when(F.col("count") >= MIN_PROBING_MENTIONS, F.col("skill_id"))
    summaries = materialize(
        mention_counts.unionByName(transcripts.select("id"), allowMissingColumns=True)
        .groupBy("id.source", "id.owner")
        .agg(
            *named(
                said=F.collect_list("skill_id"),
                repeated=F.collect_list(probed_skill_id),
            )
        )
    )
    join_keys_by_source = {
        "captions": "id",
        "screening": "id",
        "application": "application_id",
    }
    for source, join_key in join_keys_by_source.items():
        summary_column = {source: F.struct("source", "said", "repeated")}
        source_summaries = summaries.filter(F.col("source") == source)
        screenings = lookup(
            screenings, join_key, source_summaries, by="owner", **summary_column
        )
    return screenings.withColumn("talk", F.coalesce(*join_keys_by_source))


def _filter_topics(skill_ids: str) -> Column:
    return F.filter(
        "topics", lambda topic: F.array_contains(skill_ids, topic["skill_id"])
    )


def _total_weight(topics: str) -> Column:
    return F.aggregate(f"{topics}.weight", F.lit(0.0), lambda acc, weight: acc + weight)


def _listed(topics: str) -> Column:
    return F.when(F.size(topics) > 0, F.array_join(f"{topics}.name", ", ")).otherwise(
        "none"
    )


def screener_audits(tables: Tables) -> DataFrame:
    """Return one audit per screening with a transcript.

    Uses captions if available, then the screening's own transcript, then its application's.
    """
    skills = (
        get_master_records(tables, "skill")
        .filter(~is_blank("name"))
        .select("id", "name")
    )
    screenings = tables[SCREENINGS].select("id", "application_id", "screener_id")
    topic_coverage = (
        _with_transcript_mentions(screenings, tables, skills)
        .filter(F.isnotnull("talk"))
        .transform(lookup, "application_id", tables[APPLICATIONS], "openings_id")
        .transform(
            lookup,
            "openings_id",
            get_opening_topics(tables[OPENINGS], skills),
            "topics",
        )
        .withColumn("topics", coalesce_empty_array("topics"))
        .withColumn("said", _filter_topics("talk.said"))
        .withColumn("repeated", _filter_topics("talk.repeated"))
        .withColumn("missed", F.array_except("topics", "said"))
    )
    expected, covered, probed = (
        F.size(column).cast("long") for column in ("topics", "said", "repeated")
    )
    report_skill_lists = _listed("repeated"), _listed("missed")
    report_template = "Covered %d of %d skills. Probed: %s. Missed: %s."
    return select_columns(
        topic_coverage,
        screening_id="id",
        screener_id="screener_id",
        openings_id="openings_id",
        transcript_source="talk.source",
        expected=expected,
        covered=covered,
        probed=probed,
        breadth=F.when(expected > 0, 1 + 4 * covered / expected),
        depth=F.when(expected > 0, 1 + 4 * probed / F.greatest(covered, F.lit(1))),
        coverage_pct=F.when(
            expected > 0, 100 * (_total_weight("said") / _total_weight("topics"))
        ),
        missed_skills="missed.name",
        audit_report=F.format_string(
            report_template, covered, expected, *report_skill_lists
        ),
    )


def _audit_step(tables: Database, out: StepOutput) -> None:
    audits = out.save(
        SCREENER_AUDITS, screener_audits(DeclaredTables(tables.spark, tables.folder))
    )
    audited_screenings = lookup(
        add_missing_columns(tables[SCREENINGS], {AUDIT_COLUMN: "string"}),
        "id",
        audits.filter("expected > 0"),
        by="screening_id",
        _audit=F.to_json(
            F.struct("transcript_source", *_AUDIT_FIELDS, "missed_skills")
        ),
    )
    updated_screenings = audited_screenings.withColumn(
        AUDIT_COLUMN, F.coalesce("_audit", AUDIT_COLUMN)
    )
    out.write(SCREENINGS, updated_screenings.drop("_audit"))


def generate_screener_audits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Audit every screening with a transcript, and store the scores and report on its row as JSON.

    Breadth (1 to 5) scales with the share of expected skills that are covered, and depth (1 to 5)
    with the share of covered skills that are probed. Coverage is the weighted percentage of
    expected skills covered. Scores are null if no skills are expected. The report lists every
    missed skill.
    """
    audits = run_step(spark, source, target, _audit_step)[SCREENER_AUDITS]
    return audits.select("screening_id", *_AUDIT_FIELDS)

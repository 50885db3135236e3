"""Extract skill mentions from free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.columns import coalesce_zero
from hireloom.functions.text import normalize_label, words
from hireloom.model.tables import Tables, get_master_records
from hireloom.operators.frames import unpivot_columns, select_columns
from hireloom.operators.hierarchy import find_roots
from hireloom.operators.joins import balanced_join, lookup, repartition_for_fanout
from hireloom.sources.scratch import materialize

_WORD_CHARACTER = "[a-z0-9_]"


def required_skills() -> Column:
    """Explode an opening's required skills into one row per distinct, non-null skill id."""
    return F.explode(F.array_distinct(F.array_compact("required_skills.skill_id")))


def build_skill_catalog(tables: Tables) -> DataFrame:
    """Return each ``skill_id`` with its tokenized ``name`` and ``term`` (root id, else own id)."""
    skills = get_master_records(tables, "skill")
    skills_with_root = lookup(skills, "id", find_roots(skills), "root_id")
    return materialize(
        select_columns(
            skills_with_root,
            skill_id="id",
            name=words("name"),
            term=F.coalesce("root_id", "id"),
        )
    )


def find_skill_mentions(texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one ``(id, term)`` row per skill mention in ``text``. Input ids must be unique.

    Matching is case-insensitive and on whole words; a match nested in a longer one is dropped.
    Tokens are joined to skill names on the name's first word, and only those candidates are
    compared in full.
    """
    max_name_tokens = max(1, catalog.agg(F.max(F.size("name"))).first()[0] or 1)
    tokens = (
        select_columns(texts, "id", words=words("text"))
        .select("id", "words", F.posexplode_outer("words").alias("at", "word"))
        .select(
            "id",
            "at",
            "word",
            F.slice("words", F.col("at") + 1, max_name_tokens).alias("from_here"),
        )
    )
    names = select_columns(catalog, "term", "name", word=F.get("name", 0)).distinct()
    matches = balanced_join(tokens, names, "word", "inner").filter(
        "slice(from_here, 1, size(name)) = name"
    )
    end = F.col("at") + F.size("name")
    window = Window.partitionBy("id").orderBy(
        F.col("at").cast("long") * max_name_tokens - F.size("name")
    )
    max_prior_end = F.max(end).over(window.rangeBetween(Window.unboundedPreceding, -1))
    return (
        select_columns(matches, "id", "term", apart=coalesce_zero(max_prior_end) < end)
        .filter("apart")
        .drop("apart")
    )


def find_literal_mentions(texts: DataFrame, skills: DataFrame) -> DataFrame:
    """Return one ``(id, skill_id)`` row per literal occurrence of a skill's ``name`` in ``text``.

    The trimmed name must match exactly, ignoring case, with no adjacent ASCII letter, digit or
    underscore. Mentions may overlap or be nested.
    """

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(f"(?s){_WORD_CHARACTER}++|."), 0)

    names = select_columns(
        skills, skill_id="id", name=tokenize(normalize_label("name"))
    )
    max_name_tokens = names.agg(coalesce_zero(F.max(F.array_size("name")))).first()[0]
    padding = F.lit(" ")
    tokens = (
        select_columns(
            texts, "id", atoms=tokenize(F.concat(padding, F.lower("text"), padding))
        )
        .select("id", "atoms", F.posexplode_outer("atoms").alias("at", "atom"))
        .filter(F.col("atom") != padding)
        .select(
            "id",
            "atom",
            F.slice("atoms", F.col("at"), max_name_tokens + 2).alias("around"),
        )
    )
    name_length = F.array_size("name")
    matches_name = F.slice("around", 2, name_length) == F.col("name")
    adjacent_tokens = F.concat(F.get("around", 0), F.get("around", name_length + 1))
    candidate_matches = balanced_join(
        tokens, names.withColumn("atom", F.get("name", 0)), "atom", "inner"
    )
    return candidate_matches.filter(
        matches_name & ~adjacent_tokens.rlike(_WORD_CHARACTER)
    ).select("id", "skill_id")


def get_opening_texts(openings: DataFrame) -> DataFrame:
    """Unpivot titles and descriptions into ``text`` rows keyed by an ``(id, field)`` struct."""
    fields = {name: {"text": name} for name in ("job_title", "job_description")}
    texts = repartition_for_fanout(openings, "id").select(
        "id", unpivot_columns("field", fields)
    )
    return select_columns(texts, "text", id=F.struct("id", "field"))


def extract_opening_skills(openings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct ``(query, term)`` pairs for the skills each opening requires or mentions."""
    mentions = find_skill_mentions(get_opening_texts(openings), catalog)
    requirements = select_columns(openings, query="id", skill_id=required_skills())
    required_terms = balanced_join(requirements, catalog, "skill_id", "inner").select(
        "query", "term"
    )
    return required_terms.unionByName(
        select_columns(mentions, "term", query="id.id")
    ).distinct()

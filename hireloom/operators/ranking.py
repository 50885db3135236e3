"""Rank items for each query by the sum of their points over the terms shared with the query.

``query_terms`` holds unique ``(query, term)`` rows, and ``item_terms`` unique ``(item, term)`` rows
with positive integer ``points``. A ranking has ``query``, ``item``, ``rank``, ``points`` and the
sorted ``shared`` terms. Ties are broken by ascending ``item``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.columns import (
    named,
    coalesce_empty_array,
    sort_key,
    collect_sorted_set,
)
from hireloom.operators.frames import select_columns, union_all
from hireloom.operators.joins import balanced_join, repartition_for_fanout
from hireloom.operators.running import with_position
from hireloom.sources.scratch import materialize

# Up to this limit, Spark applies the per-group limit within each task, before the shuffle.
_WINDOW_LIMIT_PUSHDOWN_THRESHOLD = 1000
# Log-scale buckets per doubling. A term's postings are bucketed by their points for that term and
# for more frequent terms.
_GRADES = 4
_BLOCK_ITEMS = 4096


def top_n_per_group(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their ``rank``.

    Groups are limited within each partition first, so even a very large group sends at most
    ``count`` rows per partition to its final task.
    """

    def rank_and_limit(rows: DataFrame, *key: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        return rows.withColumn("rank", rank).filter(F.col("rank") <= count)

    if count > _WINDOW_LIMIT_PUSHDOWN_THRESHOLD:
        rows = rank_and_limit(
            rows.withColumn("_part", F.spark_partition_id()), *key, "_part"
        ).drop("_part")
    return rank_and_limit(rows, *key)


def rank_pairs(
    pairs: DataFrame, query_terms: DataFrame, item_terms: DataFrame
) -> DataFrame:
    """Rank all the given distinct ``(query, item)`` pairs, including those that score zero.

    No limit is applied, and a query with many pairs is split across tasks.
    """
    terms_by_query = query_terms.groupBy("query").agg(
        F.collect_list("term").alias("wants")
    )
    terms_by_item = item_terms.groupBy("item").agg(
        F.collect_list(F.struct("term", "points")).alias("offers")
    )
    joined = balanced_join(
        balanced_join(pairs, terms_by_item, "item"), terms_by_query, "query"
    )
    scored = materialize(
        select_columns(
            joined,
            "query",
            "item",
            **_build_score_columns(coalesce_empty_array("offers")),
        )
    )
    ranked = with_position(scored, ["query"], sort_key(-F.col("points"), "item"))
    return select_columns(ranked, *scored.columns, rank="position")


def find_top_matches(
    query_terms: DataFrame, item_terms: DataFrame, count: int
) -> DataFrame:
    """Return, for each query, the exact top ``count`` of the items that share a term with it.

    Joining on the term would pair every query with every item that has a frequent term. This uses
    a threshold algorithm instead (Fagin, Lotem and Naor, 2001; Ding and Suel, 2011). Scoring a few
    top postings per term gives a lower bound on the qualifying score. Each posting list is split
    into blocks with known maxima, and a query reads only the blocks that could reach its threshold.
    """
    # Deduplicate queries by term set, so each set (identified by ``demand``) is evaluated once.
    queries = materialize(
        query_terms.groupBy("query").agg(collect_sorted_set("term").alias("wants"))
    )
    unique_queries = materialize(
        queries.groupBy("wants").agg(F.min("query").alias("demand"))
    )
    search_terms = repartition_for_fanout(unique_queries, "demand").withColumn(
        "term", F.explode("wants")
    )
    postings = materialize(
        _build_postings(item_terms, search_terms.select("term").distinct(), count)
    )

    thresholds = _compute_score_thresholds(search_terms, postings, count)
    search_terms = balanced_join(search_terms, thresholds, "demand").fillna(
        0, ["threshold"]
    )
    block_stats = materialize(_blocks(postings))
    candidate_blocks = balanced_join(
        _with_slack(search_terms, block_stats), block_stats, "term", "inner"
    ).filter(F.col("most_points") + F.least("most_rest", "slack") >= F.col("threshold"))
    block_key = ["term", "grade", "part"]
    block_reads = candidate_blocks.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    block_postings = balanced_join(postings, block_stats, block_key[:2]).withColumn(
        "part", F.pmod(F.xxhash64("item"), "parts")
    )
    candidates = repartition_for_fanout(
        block_reads.select(*block_key, "demand", "wants", "threshold"), *block_key
    ).join(block_postings.select(*block_key, "item", "tail"), block_key)
    top_matches = _best(candidates, count, at_least=F.col("threshold"))
    query_mapping = balanced_join(queries, unique_queries, "wants").select(
        "query", "demand"
    )
    return balanced_join(query_mapping, top_matches, "demand", "inner").drop("demand")


def _build_score_columns(term_points: Column) -> dict[str, Column]:
    shared = F.filter(
        term_points, lambda entry: F.array_contains("wants", entry["term"])
    )
    return {
        "points": _array_sum(shared["points"]),
        "shared": F.sort_array(shared["term"]),
    }


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _build_postings(item_terms: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """Build an inverted index with one posting per item and term.

    A posting's ``tail`` lists the item's points for that term and for its more frequent terms. For
    the rarest term that an item shares with a query, the tail gives the item's full score. Among
    items with an identical tail, only the lowest ``count`` can therefore qualify through it.
    """
    relevant_item_terms = balanced_join(
        item_terms.select("item", "term", "points"), terms, "term", "left_semi"
    )
    term_counts = relevant_item_terms.groupBy("term").agg(F.count("*").alias("holders"))
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "term", "points")))
    items = (
        balanced_join(relevant_item_terms, term_counts, "term")
        .groupBy("item")
        .agg(rarest_first.alias("all"))
    )
    tail = F.slice("all", F.col("pos") + 1, F.size("all"))
    postings = select_columns(
        items.select("*", F.posexplode("all")), "item", "col.*", tail=tail
    )
    log_points = F.log2("points") * _GRADES
    log_rest = F.log2(F.col("rest") + 1) * _GRADES
    return (
        top_n_per_group(postings, ["tail"], [F.asc("item")], count)
        .drop("rank")
        .withColumn("rest", _array_sum(F.col("tail.points")) - F.col("points"))
        .withColumn(
            "grade", F.struct(*named(own=F.ceil(log_points), rest=F.ceil(log_rest)))
        )
    )


def _blocks(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term", "grade").agg(
        F.max("holders").alias("commonness"),
        F.max("points").alias("most_points"),
        F.max("rest").alias("most_rest"),
        F.ceil(F.count("*") / _BLOCK_ITEMS).alias("parts"),
    )


def _compute_score_thresholds(
    search_terms: DataFrame, postings: DataFrame, count: int
) -> DataFrame:
    """Return, per unique query, a score that at least ``count`` items are known to reach."""
    sort_scores = (F.col("points"), F.col("points") + F.col("rest"))
    top_postings = union_all(
        top_n_per_group(
            postings, ["term"], [F.desc(score), F.desc("rest"), F.asc("item")], count
        )
        for score in sort_scores
    )
    top_matches = _best(
        balanced_join(search_terms, top_postings, "term", "inner"),
        count,
        at_least=F.lit(0),
    )
    return select_columns(
        top_matches.filter(F.col("rank") == count), "demand", threshold="points"
    )


def _with_slack(search_terms: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Add ``slack``, an upper bound on the points that a query's more frequent terms can add."""
    term_bounds = block_stats.groupBy("term", "commonness").agg(
        F.max("most_points").alias("ceiling")
    )
    frequency_window = Window.partitionBy("demand").orderBy(
        F.desc("commonness"), F.desc("term")
    )
    slack = F.sum("ceiling").over(frequency_window) - F.col("ceiling")
    return select_columns(
        balanced_join(search_terms, term_bounds, "term", "inner"),
        *search_terms.columns,
        slack=slack,
    )


def _best(candidates: DataFrame, count: int, at_least: Column) -> DataFrame:
    scored = select_columns(
        candidates,
        "demand",
        "item",
        **_build_score_columns(F.col("tail")),
        needed=at_least,
    )
    return top_n_per_group(
        scored.filter("points >= needed")
        .groupBy("demand", "item")
        .agg(
            F.max("points").alias("points"),
            F.max_by("shared", "points").alias("shared"),
        ),
        ["demand"],
        [F.desc("points"), F.asc("item")],
        count,
    )

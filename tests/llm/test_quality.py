"""Tests for importance weights against direct counts, and resampling against its distribution."""

import re
from collections import Counter
from itertools import pairwise
from math import log

import pytest
from pyspark.sql import functions as F

from hireloom.llm.corpus import uniform
from hireloom.llm.jobs import select_by_quality
from hireloom.llm.quality import fit_log_ratios, compute_importance_weights, resample
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_by_key, records, stored


def test_weights_are_log_ratio_of_target_and_raw_models(spark):
    rows = [
        (1, "good plain text, good text"),
        (2, "BUY!!! BUY!!! text"),
        (3, "plain text"),
    ]
    num_buckets = 4099

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *pairwise(tokens)]

    target_counts = Counter(extract_ngrams(rows[0][1]))
    raw_counts = Counter(g for _, text in rows for g in extract_ngrams(text))

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    docs = documents(spark, rows)
    weights = compute_importance_weights(
        docs, fit_log_ratios(docs.filter("doc_id = 1"), docs, num_buckets)
    )
    expected = {
        doc_id: sum(map(log_ratio, extract_ngrams(text))) for doc_id, text in rows
    }
    assert collect_by_key(weights, "doc_id", "log_weight") == pytest.approx(expected)


def test_small_sample_is_proportional_to_weights_and_deterministic_per_seed(spark):
    weights = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.lit(1).alias("n_features"),
        F.log(F.col("id") % 3 + 1.0).alias("log_weight"),
    )

    def draw_sample(seed):
        return {
            row["doc_id"]
            for row in records(resample(weights, 3000, seed).filter("kept"))
        }

    sampled_ids = draw_sample(1)
    counts = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert [counts[0], counts[1], counts[2]] == pytest.approx([500, 1000, 1500], abs=90)
    assert len(sampled_ids) == 3000 and sampled_ids == draw_sample(1) != draw_sample(2)


def test_ranks_all_edge_case_rows_and_never_selects_blank_texts(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    log_ratios = fit_log_ratios(documents(spark, []), docs)
    assert log_ratios == pytest.approx(0)
    ranked = resample(compute_importance_weights(docs, log_ratios), k=100)
    expected = [
        {"doc_id": doc_id, "kept": bool((text or "").strip())}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(ranked.select("doc_id", "kept"), expected)
    assert sorted(row["rank"] for row in records(ranked)) == list(
        range(len(EDGE_CASE_ROWS))
    )
    assert resample(
        compute_importance_weights(documents(spark, []), log_ratios), k=5
    ).isEmpty()


def test_weights_rank_held_out_documents_by_quality(spark, sample):
    quality = {row["doc_id"]: row["quality"] for row in stored(sample, "labels")}
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    target = docs.filter(
        F.col("doc_id").isin([n for n in quality if quality[n] and n % 3])
    )
    weights = compute_importance_weights(docs, fit_log_ratios(target, docs))
    weight_by_id = collect_by_key(weights, "doc_id", "log_weight")
    positives, negatives = (
        [weight_by_id[n] for n in quality if n % 3 == 0 and quality[n] == q]
        for q in (1, 0)
    )
    assert sum(pos > neg for pos in positives for neg in negatives) > 0.85 * len(
        positives
    ) * len(negatives)


def test_job_selects_high_quality_fraction(spark, sample):
    quality = {row["doc_id"]: row["quality"] for row in stored(sample, "labels")}
    kept_by_id = collect_by_key(select_by_quality(spark, sample), "doc_id", "kept")
    positive_ids = [doc_id for doc_id in quality if quality[doc_id]]
    assert sum(kept_by_id.values()) == round(
        len(kept_by_id) * len(positive_ids) / len(quality)
    )
    assert sum(kept_by_id[doc_id] for doc_id in positive_ids) > 0.95 * len(positive_ids)


def test_resample_matches_gumbel_top_k_reference(spark):
    weights = spark.sql(
        "SELECT id doc_id, 1L n_features, sin(id) log_weight FROM range(500)"
    )
    rows = records(weights.withColumn("draw", uniform(F.lit(3), "doc_id")))
    rows.sort(key=lambda row: row["log_weight"] - log(-log(row["draw"])), reverse=True)
    actual = collect_by_key(
        resample(weights, 60, seed=3).filter("kept"), "rank", "doc_id"
    )
    assert actual == {rank: row["doc_id"] for rank, row in enumerate(rows[:60])}


@pytest.mark.parametrize(
    ("rows", "labels", "kept"),
    [
        ([(1, "a"), (2, " ")], [], {1: True, 2: False}),
        ([(1, "a"), (2, "b")], [(1, None)], {1: True, 2: True}),
        ([(1, "a"), (2, "b")], [(1, 0), (None, 0)], {1: False, 2: False}),
        ([], [(1, 1)], {}),
    ],
    ids=["no labels", "null quality", "nothing good", "no documents"],
)
def test_job_handles_edge_case_tables(spark, tmp_path, rows, labels, kept):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality long")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        collect_by_key(select_by_quality(spark, str(tmp_path)), "doc_id", "kept")
        == kept
    )

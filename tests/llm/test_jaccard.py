"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from hireloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    build_similarity_graph,
)
from hireloom.llm.jobs import group_similar_documents
from hireloom.llm.linking import cluster_buckets
from hireloom.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    connected_components,
    words,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    collect_by_key,
    settings,
    measure_shuffle_bytes,
    stored,
)


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + size]) for start in starts}


def brute_force_components(rows, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.words)
        for doc_id, text in rows
        if doc_id is not None
    }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        )

    edges = (
        pair
        for pair in combinations(shingle_sets, 2)
        if is_similar(*map(shingle_sets.get, pair))
    )
    component_ids = connected_components(shingle_sets, edges)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles(text, similarity.words)),
            "component_id": component_ids.get(doc_id),
        }
        for doc_id, text in rows
    ]


def make_near_duplicates(seed):
    """Generate near-duplicate texts through small random edits, many with shared boilerplate."""
    rng = Random(seed)
    boilerplate = words(rng, 60)
    texts = [words(rng, rng.randint(1, 90)) + boilerplate * (n % 2) for n in range(14)]
    for _ in range(220):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(text))
            text[position : position + rng.randint(0, 3)] = words(
                rng, rng.randint(0, 3)
            )
        texts.append(text)
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("similarity", "fragments"),
    [
        (SimilarityConfig(3, 90), 8),
        (SimilarityConfig(5, 80), 3),
        (SimilarityConfig(1, 60), 1),
    ],
)
def test_clusters_match_brute_force(spark, similarity, fragments):
    rows = make_near_duplicates(fragments) + EDGE_CASE_ROWS
    actual = cluster_near_duplicates(documents(spark, rows), similarity, fragments)
    assert_same_rows(actual, brute_force_components(rows, similarity))


def test_graph_lists_all_edges_between_distinct_sets_with_overlap(spark):
    rows = make_near_duplicates(4)
    sets = {doc_id: frozenset(shingles(text, 5)) for doc_id, text in rows if text}
    canonical_ids = {ngrams: doc_id for doc_id, ngrams in reversed(sets.items())}
    expected = [
        (left, right, len(sets[left]), len(sets[right]), len(sets[left] & sets[right]))
        for left, right in combinations(sorted(canonical_ids.values()), 2)
        if 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right])
    ]
    pairs, members = build_similarity_graph(documents(spark, rows))
    assert_rows(pairs, *expected)
    assert_rows(
        members,
        *((doc_id, canonical_ids.get(sets.get(doc_id), doc_id)) for doc_id, _ in rows),
    )


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    ten_words = words(Random(1), 10)
    nine_words = words(Random(2), 9)
    rows = [
        (1, " ".join(ten_words)),
        (2, "\t".join(ten_words[:9]).upper()),
        (3, " ".join(nine_words)),
        (4, " ".join(nine_words[:8])),
        (5, ""),
        (6, None),
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs, SimilarityConfig(words=1, percent=90))
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"), [{"doc_id": n} for n in (1, 3, 4, 5, 6, 7, None)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_skewed_bucket_needs_few_comparisons_per_item(spark):
    """One bucket holds a 2,000-item cluster, 2,000 incompatible items and a two-item cluster."""
    is_incompatible = F.col("id").between(2000, 3999)
    entries = spark.range(4002).withColumns(
        {"bucket": F.lit(0), "traits": is_incompatible.cast("int")}
    )
    comparison_counts = []

    def verify(pairs):
        comparison_counts.append(pairs.count())
        return pairs.filter("(one < 2000) = (other < 2000)")

    labels = cluster_buckets(
        materialize(entries), lambda left, right: left + right == 0, verify
    )
    expected = dict.fromkeys(range(2000), 0) | {4000: 4000, 4001: 4000}
    assert collect_by_key(labels, "id", "component") == expected
    assert sum(comparison_counts) < 3 * 4002


def test_job_matches_brute_force_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in stored(sample, "documents")]
    assert_same_rows(
        group_similar_documents(spark, sample),
        brute_force_components(rows, SimilarityConfig(3, 90)),
    )


def test_rows_with_same_id_are_kept_or_dropped_together(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "c"),
        (3, "d"),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).select("doc_id", "text")
    assert_rows(deduplicated, (1, "a"), (1, "b"), (2, "c"), (None, "c"), (None, "c"))


def test_unmatched_texts_are_not_shuffled(spark, monkeypatch):
    rows = [(doc_id, random_text(max(doc_id, 1), 2000)) for doc_id in range(100)]
    docs = materialize(documents(spark, rows))
    shuffle_bytes = []

    def materialize_spy(df):
        if "grams" in df.columns:
            shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df)

    monkeypatch.setattr("hireloom.llm.jaccard.materialize", materialize_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes.append(measure_shuffle_bytes(drop_near_duplicates(docs)))
    assert len(shuffle_bytes) == 2 and max(shuffle_bytes) < 6 * len(rows[0][1])


def test_overlapping_sets_below_threshold_are_not_shuffled_for_verification(spark):
    passages = [random_text(seed, 100) for seed in range(10)]
    texts = [" ".join(subset) for subset in combinations(passages, 8)]
    docs = documents(spark, enumerate([*texts, f"{texts[0]} more"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges = build_similarity_graph(docs, SimilarityConfig(3, 90)).pairs.select(
            "one", "other"
        )
        assert measure_shuffle_bytes(edges) < 8 * 800 * len(texts) / 4
    assert_rows(edges, (0, len(texts)))

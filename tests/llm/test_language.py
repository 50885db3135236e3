"""Tests for language identification, measured by accuracy on held-out texts."""

import zlib
from itertools import product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from corpus_pipeline import identify_language
from hireloom.llm.jobs import identify_languages
from hireloom.llm.language import (
    OneVsOneClassifier,
    filter_by_language_confidence,
    predict_language,
    train_language_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words
from tests.support import collect_by_key, records, stored

# Synthetic languages. Related languages share most syllables; "xx" belongs to no listed family.
NORTH = "sk et ig en ar om".split()
SOUTH = "la io ve ra mi co".split()
SYLLABLES = {
    "da": [*NORTH, "øj"],
    "no": [*NORTH, "kj"],
    "sv": [*NORTH, "äv"],
    "es": [*SOUTH, "ñu"],
    "pt": [*SOUTH, "ão"],
    "xx": "жи ло ма ны".split(),
}


def make_labelled_rows(seed, per_language):
    rng = Random(seed)
    languages = [lang for lang in SYLLABLES for _ in range(per_language)]
    texts = (" ".join(words(rng, 25, SYLLABLES[lang])) for lang in languages)
    return list(zip(range(len(languages)), texts, languages, strict=True))


def predict_languages(spark, model, rows):
    predictions = documents(spark, rows).select(
        "doc_id", "text", predict_language(model).alias("found")
    )
    return records(predictions.select("doc_id", "text", "found.*"))


@pytest.fixture(scope="module")
def model(spark):
    majority_rows = [row for row in make_labelled_rows(1, 600) if row[2] == "da"]
    rows = [
        *make_labelled_rows(0, 40),
        *majority_rows,
        *EDGE_CASE_ROWS,
        (1, None, "zz"),
        (2, "123", "zz"),
    ]
    return train_language_model(documents(spark, rows), max_examples=200)


def test_distinguishes_related_languages_despite_class_imbalance(spark, model):
    assert {
        family: classifier.labels for family, classifier in model.within.items()
    } == {
        "germanic": ("da", "no", "sv"),
        "romance": ("es", "pt"),
        "xx": ("xx",),
    }
    rows = make_labelled_rows(2, 30)
    is_correct = [
        row["lang"] == rows[row["doc_id"]][2]
        for row in predict_languages(spark, model, rows)
    ]
    assert sum(is_correct) >= 0.98 * len(rows)


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    predictions = predict_languages(spark, model, EDGE_CASE_ROWS)
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert row["lang"] in (SYLLABLES if has_letters else ["und"])
        assert 0 < row["score"] <= 1 if has_letters else row["score"] == 0


def test_classification_uses_full_text(model):
    rng = Random(3)
    text = " ".join(
        words(rng, 2000, SYLLABLES["es"]) + words(rng, 30_000, SYLLABLES["sv"])
    )
    assert model.classify(text)[:2] == ("germanic", "sv")


def test_confidence_filter_drops_unidentified_texts(spark, model):
    docs = documents(
        spark,
        [
            *make_labelled_rows(4, 1),
            (10, "12345"),
            (11, None),
            (12, "日本語のテキスト"),
        ],
    )
    filtered = filter_by_language_confidence(docs, model, min_score=0.7)
    assert filtered.columns == docs.columns
    assert sorted(collect_by_key(filtered, "doc_id", "text")) == list(range(6))


@pytest.mark.parametrize("learnt", [("da",), ("da", "es"), ("da", "sv", "es", "pt")])
def test_pipeline_stage_drops_gibberish_and_unknown_languages(spark, learnt):
    rng = Random(5)
    training_rows = [row for row in make_labelled_rows(5, 40) if row[2] in learnt]
    unlabelled_rows = [
        (1000 + doc_id, text)
        for doc_id, text, lang in make_labelled_rows(6, 10)
        if lang in learnt
    ]
    # The gibberish and unknown-language texts are synthetic.
    alphabets = [list(ascii_lowercase), SYLLABLES["xx"], "ku ha zu wi ty bo".split()]
    unknown_texts = [" ".join(words(rng, 40, alphabet)) for alphabet in alphabets * 10]
    docs = documents(
        spark, [*training_rows, *unlabelled_rows, *enumerate(unknown_texts, 2000)]
    )
    filtered = collect_by_key(
        identify_language(spark, docs, "unused"), "doc_id", "text"
    )
    assert set(filtered) == {row[0] for row in training_rows + unlabelled_rows}


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = train_language_model(documents(spark, []))
    assert empty_model.classify("words") == ("und", "und", 0)
    filtered = filter_by_language_confidence(
        documents(spark, [(1, "words"), (2, "42")]), empty_model
    )
    assert collect_by_key(filtered, "doc_id", "text") == {1: "words"}


def test_job_is_accurate_on_held_out_split(spark, sample):
    predictions = collect_by_key(
        identify_languages(spark, sample), "doc_id", "held_out", "lang_pred"
    )
    labels = {row["doc_id"]: row["lang"] for row in stored(sample, "documents")}
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert held_out == {doc_id for doc_id in labels if predictions[doc_id][0]}
    assert sum(
        predictions[doc_id][1] == labels[doc_id] for doc_id in held_out
    ) >= 0.98 * len(held_out)


@pytest.mark.parametrize("copied", ["Seite nicht gefunden", "404"])
def test_duplicates_do_not_displace_training_examples(spark, copied):
    docs = documents(
        spark, [row for row in make_labelled_rows(7, 100) if row[2] in ("da", "es")]
    )
    duplicates = spark.sql(
        f"SELECT id AS doc_id, '{copied}' text, 'da' lang FROM range(1000, 501000)"
    )
    filtered = identify_language(
        spark, docs.unionByName(duplicates, allowMissingColumns=True), "unused"
    )
    assert collect_by_key(
        filtered.filter("doc_id < 1000"), "doc_id", "lang"
    ) == collect_by_key(docs, "doc_id", "lang")


@pytest.mark.parametrize("examples", [1, 2, 19, 20])
def test_rejects_gibberish_and_accepts_clean_text_with_few_examples(spark, examples):
    trained_model = train_language_model(
        documents(spark, make_labelled_rows(8, examples))
    )
    rng = Random(8)
    gibberish = (" ".join(words(rng, 40, list(ascii_lowercase))) for _ in range(200))
    assert not any(map(trained_model.recognises, gibberish))
    assert all(
        trained_model.recognises(text, min_score=0)
        for _, text, _ in make_labelled_rows(9, 20)
    )


def test_svm_matches_brute_force_max_margin_direction():
    angles = np.radians([10, 35, 60, -50, -70, -110])
    features = np.zeros((len(angles), 4096), np.float32)
    features[:, 0], features[:, 1] = np.cos(angles), np.sin(angles)
    (weights,) = OneVsOneClassifier.fit(
        features, {"a": np.arange(3), "b": np.arange(3, 6)}
    ).machines
    labels = np.repeat([1, -1], 3)
    best_angle = max(
        range(360),
        key=lambda angle: (labels * np.cos(angles - np.radians(angle))).min(),
    )
    assert np.degrees(np.arctan2(weights[1], weights[0])) == pytest.approx(
        best_angle, abs=0.5
    )


def test_one_vs_one_predicts_label_with_most_votes():
    for margins in product((-2.0, -1.0, 1.5), repeat=6):
        margin_matrix = np.zeros((4, 4))
        margin_matrix[np.triu_indices(4, 1)] = margins
        scores = [
            ((row > 0).sum(), row.sum()) for row in margin_matrix - margin_matrix.T
        ]
        label, _ = OneVsOneClassifier(tuple("abcd"), np.array(margins)[:, None]).decide(
            np.ones(1)
        )
        assert label == "abcd"[scores.index(max(scores))]

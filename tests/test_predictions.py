"""Test that models outperform a constant baseline on held-out rows without label leakage."""

from statistics import fmean

import pytest
from pyspark.sql import functions as F

from hireloom.jobs.skills.predictions import (
    predict_ratings,
    predict_selection,
    predict_selections,
    predict_skill_rating,
)
from hireloom.model.tables import APPLICATIONS, RATINGS, override_tables
from tests.support import collect_by_key, make_keyed_row, records, sorted_values


def test_rating_model_has_lower_rmse_than_mean_baseline(run, sample):
    rows = records(run(predict_skill_rating, sample).result)
    train_mean = fmean(row["overall_rating"] for row in rows if row["split"] == "train")
    held_out = [row for row in rows if row["split"] == "test"]
    model_mse = fmean(
        (row["predicted_rating"] - row["overall_rating"]) ** 2 for row in held_out
    )
    baseline_mse = fmean((train_mean - row["overall_rating"]) ** 2 for row in held_out)
    assert len(held_out) >= 200
    assert model_mse**0.5 <= 0.85 * baseline_mse**0.5


def test_selection_model_meets_auc_threshold(run, sample):
    held_out = run(predict_selection, sample).result.filter("split = 'test'")
    positives, negatives = (
        sorted_values(held_out.filter(f"label = {n}"), "probability") for n in (1, 0)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert min(len(positives), len(negatives)) >= 20
    assert auc >= 0.65


def test_held_out_ratings_do_not_influence_predictions(run, sample):
    original_run = run(predict_skill_rating, sample)
    flipped_rating = F.expr("IF(id % 5 = 0, 6 - overall_rating, overall_rating)")
    actual = predict_ratings(
        original_run.before[RATINGS].withColumn("overall_rating", flipped_rating)
    )
    expected = collect_by_key(original_run.result, "id", "predicted_rating")
    assert collect_by_key(
        actual.select("id", "predicted_rating"), "id", "predicted_rating"
    ) == (pytest.approx(expected))


def test_held_out_decisions_do_not_influence_predictions(run, sample):
    original_run = run(predict_selection, sample)
    modified_status = F.expr(
        "IF(profiles_database_id RLIKE '^[0-3]', 'Selected', status)"
    )
    applications = original_run.before[APPLICATIONS].withColumn(
        "status", modified_status
    )
    actual = predict_selections(
        override_tables(original_run.before, {APPLICATIONS: applications})
    )
    columns = ("application_id", "probability")
    expected = collect_by_key(original_run.result, *columns)
    assert collect_by_key(actual.select(*columns), *columns) == pytest.approx(expected)


def test_every_row_of_messy_data_gets_a_prediction_in_range(run, messy):
    rating_run = run(predict_skill_rating, messy)
    selection_run = run(predict_selection, messy)
    ratings = collect_by_key(rating_run.result, "id", "predicted_rating")
    assert len(ratings) == rating_run.before[RATINGS].count()
    assert all(1 <= rating <= 5 for rating in ratings.values())
    probabilities = collect_by_key(
        selection_run.result, "application_id", "probability"
    )
    assert len(probabilities) == selection_run.before[APPLICATIONS].count()
    assert all(0 <= probability <= 1 for probability in probabilities.values())


def test_predictions_default_to_midpoint_without_labels(run, build):
    source = build(
        applications_id=[make_keyed_row("a")],
        candidate_skill_map=[{"id": 1, "candidate_id": "c", "skill_id": "s"}],
    )
    assert sorted_values(
        run(predict_skill_rating, source).result, "predicted_rating"
    ) == [3.0]
    assert sorted_values(run(predict_selection, source).result, "probability") == [0.5]

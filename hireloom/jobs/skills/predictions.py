"""Spark ML models that predict screening ratings and selection.

Each job holds out a deterministic subset of the labelled rows as a test split and scores every
row, so the output can be used to evaluate the model on unseen data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import named, coalesce_false, coalesce_zero
from hireloom.functions.text import normalize_label
from hireloom.model.tables import APPLICATIONS, PROFILES, RATINGS, Tables
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import lookup
from hireloom.sources.database import DeclaredTables
from hireloom.sources.scratch import materialize

# Valid range of each rating; out-of-range values are treated as missing.
_RATING_RANGES = {
    "self_rating": (1, 10),
    "pre_screening_ai_rating": (0, 5),
    "conceptual_rating": (0, 5),
    "practical_rating": (0, 5),
    "coding_rating": (0, 5),
    "overall_rating": (1, 5),
    "communication_rating": (1, 5),
    "confidence_rating": (1, 5),
}
_PROFILE_RATINGS = ("communication_rating", "confidence_rating")
_SKILL_RATINGS = tuple(name for name in _RATING_RANGES if name not in _PROFILE_RATINGS)

# Pseudo-count that shrinks each skill's effect toward zero, like extra rows with zero residual.
_SKILL_PRIOR_ROWS = 20


def _rating_if_valid(column: str) -> Column:
    return F.when(F.col(column).between(*_RATING_RANGES[column]), F.col(column))


def _log_scale(column: str) -> Column:
    return F.when(F.col(column) >= 0, F.log1p(column))


def _build_features(inputs: Iterable[Column]) -> Column:
    """Zero-fill each input and add a missing-value indicator so the model learns an imputation."""
    pairs = ((coalesce_zero(value), value.isNull()) for value in inputs)
    return F.array(*(feature.cast("double") for pair in pairs for feature in pair))


def predict_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``split`` and ``predicted_rating`` (linear regression plus per-skill mean residual)."""
    label = _rating_if_valid("overall_rating").cast("double")
    split = F.when(label.isNull(), "unlabelled").when(F.col("id") % 5 == 0, "test")
    inputs = [
        _rating_if_valid("self_rating"),
        _rating_if_valid("pre_screening_ai_rating"),
        _log_scale("number_of_projects"),
    ]
    dataset = select_columns(
        ratings,
        "id",
        "skill_id",
        "overall_rating",
        label=label,
        split=split.otherwise("train"),
        features=array_to_vector(_build_features(inputs)),
    )
    train = dataset.filter("split = 'train'")
    min_label, max_label = train.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return dataset.withColumn("predicted_rating", F.lit(min_label or 3.0))

    model = LinearRegression(solver="normal", regParam=0.001).fit(train)
    residual = F.col("label") - F.col("prediction")
    skill_effects = (
        model.transform(train)
        .groupBy("skill_id")
        .agg((F.sum(residual) / (F.count("*") + _SKILL_PRIOR_ROWS)).alias("effect"))
    )
    estimate = F.col("prediction") + coalesce_zero("effect")
    scored = lookup(
        model.transform(dataset), "skill_id", skill_effects, "effect", by="skill_id"
    )
    return scored.withColumn(
        "predicted_rating", F.least(F.greatest(estimate, F.lit(1)), F.lit(5))
    )


def predict_skill_rating(spark: SparkSession, source: str) -> DataFrame:
    """Predict each skill's screening rating from features available before the screening."""
    predictions = predict_ratings(DeclaredTables(spark, source)[RATINGS])
    return predictions.select("id", "split", "overall_rating", "predicted_rating")


def _build_selection_dataset(tables: Tables) -> DataFrame:
    """Return each application's ``label``, ``split`` and candidate features (``inputs``)."""
    rating_averages = {name: F.avg(_rating_if_valid(name)) for name in _SKILL_RATINGS}
    candidate_ratings = (
        tables[RATINGS].groupBy("candidate_id").agg(*named(**rating_averages))
    )
    profiles = lookup(
        tables[PROFILES],
        "airtable_id",
        candidate_ratings,
        *rating_averages,
        by="candidate_id",
    )
    inputs = {
        **{name: F.col(name) for name in rating_averages},
        **{name: _rating_if_valid(name) for name in _PROFILE_RATINGS},
        "pay": _log_scale("ctc_lpa"),
    }
    status = normalize_label("status")
    is_rejected = status.isin("client rejected", "screening rejected")
    label = F.when(status == "selected", 1).when(is_rejected, 0)
    # Split by profile so that a candidate's applications never span both train and test.
    is_holdout = coalesce_false(F.col("profiles_database_id").rlike("^[0-3]"))
    return select_columns(
        lookup(tables[APPLICATIONS], "profiles_database_id", profiles, **inputs),
        application_id="id",
        split=F.when(label.isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train"),
        label=label,
        inputs=_build_features(map(F.col, inputs)),
    )


def predict_selections(tables: Tables) -> DataFrame:
    """Return applications with ``split``, ``label`` and a logistic regression ``probability``."""
    dataset = materialize(_build_selection_dataset(tables))
    dataset = dataset.withColumn("features", array_to_vector("inputs"))
    train = dataset.filter("split = 'train'")
    train_count, selected_count = train.agg(
        F.count("*"), coalesce_zero(F.sum("label"))
    ).first()
    if selected_count in (0, train_count):
        return dataset.withColumn(
            "probability", F.lit((selected_count + 1) / (train_count + 2))
        )

    # Regularization acts as a fixed prior: strong on small training sets, weaker as they grow.
    reg_param = 0.001 + 10 / train_count
    model = LogisticRegression(regParam=reg_param, tol=1e-4, probabilityCol="odds").fit(
        train
    )
    return model.transform(dataset).withColumn(
        "probability", vector_to_array("odds")[1]
    )


def predict_selection(spark: SparkSession, source: str) -> DataFrame:
    """Predict each application's selection probability, training on those with a known outcome."""
    predictions = predict_selections(DeclaredTables(spark, source))
    return predictions.select("application_id", "split", "label", "probability")

"""Two-stage language identification: predict the family, then the language within it.

Each stage is a set of one-vs-one linear support vector machines (SVMs) on hashed byte n-grams.
Each SVM within a family is trained on only its two languages, so it learns the features that
distinguish closely related languages rather than those they share.

The SVMs only pick the closest known language. Unknown languages are detected with a fit score: the
likelihood of a text's n-grams in a language, relative to that language's held-out examples.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName
from hireloom.llm.arrays import each_value, to_utf8_buffer
from hireloom.llm.corpus import uniform, sanitize_text
from hireloom.llm.runtime import ship_package
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import balanced_join
from hireloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_EXAMPLES = 4000
MIN_SCORE = 0.3
# Clean held-out texts have a fit score of about 1, and rarely below 0.2. In unknown languages,
# 99% of texts score below 0.1, and random letters score below -0.5.
MIN_FIT = 0.15

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

_SVM_PENALTY = 2.0
_EPOCHS = 8
# Converts a margin to log odds: a text exactly on an SVM's margin gets a probability of 98%.
_MARGIN_SCALE = 4.0
# Probability mass reserved for names, quotes and other n-grams missing from the training examples.
_UNSEEN_FRACTION = 0.1
# An unseen text is expected to score at least this fraction of its language's training score.
_MIN_TRANSFER = 0.25


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier with one linear SVM per pair of labels, in `itertools.combinations` order."""

    labels: tuple[str, ...]
    machines: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, rows_by_label: Mapping[str, np.ndarray]
    ) -> OneVsOneClassifier:
        """Train on ``features``, given the row indices of each label in ``rows_by_label``."""
        labels = tuple(sorted(rows_by_label))
        svm_weights = [
            _fit_svm(features, rows_by_label[a], rows_by_label[b])
            for a, b in combinations(labels, 2)
        ]
        return cls(labels, np.array(svm_weights, np.float32).reshape(-1, _NUM_FEATURES))

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """Return the label with the most pairwise votes, and its lowest pairwise probability.

        Ties are broken by the larger sum of margins, then by label order.
        """
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        margins = {label: [] for label in self.labels}
        pairwise_margins = zip(
            combinations(self.labels, 2),
            (self.machines @ features).tolist(),
            strict=True,
        )
        for (positive_label, negative_label), margin in pairwise_margins:
            margins[positive_label].append(margin)
            margins[negative_label].append(-margin)
        best_label = max(
            margins,
            key=lambda label: (sum(m > 0 for m in margins[label]), sum(margins[label])),
        )
        return best_label, float(
            0.5 + 0.5 * np.tanh(0.5 * _MARGIN_SCALE * min(margins[best_label]))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, per-family language classifiers and per-language n-gram profiles."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]
    profiles: Mapping[str, np.ndarray]

    def classify(self, text: str) -> tuple[str, str, float]:
        """Return the predicted family, language and a confidence score from 0 to 1.

        The result is undetermined with score 0 if the text has no letters or the model is empty.
        """
        if not self.within or not _has_letter(text):
            return UNDETERMINED, UNDETERMINED, 0.0
        return self._decide(_extract_features(text))

    def recognises(
        self, text: str, min_score: float = MIN_SCORE, min_fit: float = MIN_FIT
    ) -> bool:
        """Check whether the text meets ``min_score``, and ``min_fit`` for at least one language."""
        if not self.within or not _has_letter(text):
            return False
        features = _extract_features(text)
        *_, score = self._decide(features)
        frequencies = np.square(features)
        meets_min_fit = (
            profile @ frequencies >= min_fit for profile in self.profiles.values()
        )
        return score >= min_score and any(meets_min_fit)

    def _decide(self, features: np.ndarray) -> tuple[str, str, float]:
        family, family_prob = self.between.decide(features)
        language, language_prob = self.within[family].decide(features)
        return family, language, family_prob * language_prob


def train_language_model(
    labelled_docs: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Uses at most ``max_examples`` full texts, deduplicated, sampled by hash and roughly balanced
    across languages. Only the feature vectors (8 kB each) are collected to the driver.
    """
    ship_package(labelled_docs.sparkSession)

    @F.arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = (
            _extract_features(text).astype(np.float16).tobytes()
            for text in each_value(texts)
        )
        return pa.array(vectors, pa.binary())

    with scratch_scope():
        sample = _balanced_sample(labelled_docs, max_examples)
        examples = select_columns(
            sample, "lang", "draw", vector=vectorize("text")
        ).toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    data, _ = to_utf8_buffer(examples["vector"].combine_chunks())
    features = data.view(np.float16).reshape(-1, _NUM_FEATURES)
    labels = examples["lang"].to_numpy()

    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    rows_by_family: dict[str, dict[str, np.ndarray]] = {}
    for label in sorted(set(labels)):
        rows_by_family.setdefault(family_by_language.get(label, label), {})[label] = (
            np.flatnonzero(labels == label)
        )
    pooled_rows = {
        family: np.concatenate(list(rows.values()))
        for family, rows in rows_by_family.items()
    }
    language_classifiers = {
        family: OneVsOneClassifier.fit(features, rows)
        for family, rows in rows_by_family.items()
    }
    profiles = {
        label: _fit_profile(features[rows])
        for rows_by_language in rows_by_family.values()
        for label, rows in rows_by_language.items()
    }
    return LanguageModel(
        OneVsOneClassifier.fit(features, pooled_rows), language_classifiers, profiles
    )


def predict_language(model: LanguageModel, text: ColumnOrName = "text") -> Column:
    """Return a struct of ``family``, ``lang`` and ``score`` that depends only on the row's text."""
    ship_package()
    result_type = pa.struct(
        {"family": pa.string(), "lang": pa.string(), "score": pa.float64()}
    )

    @F.arrow_udf("family string, lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.classify(text) for text in each_value(texts)], result_type
        )

    # Mark the UDF nondeterministic so that a filter on the result does not evaluate it twice.
    return classify.asNondeterministic()(sanitize_text(text))


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Return the rows, unchanged, whose text meets the ``min_score`` and ``min_fit`` thresholds.

    Texts with no letters are always dropped. An empty model keeps all other texts.
    """
    docs_with_letters = docs.filter(sanitize_text().rlike(r"\p{L}"))
    if not model.within:
        return docs_with_letters
    ship_package(docs.sparkSession)

    @F.arrow_udf("boolean")
    def is_recognised(texts: pa.Array) -> pa.Array:
        mask = [
            model.recognises(text, min_score, min_fit) for text in each_value(texts)
        ]
        return pa.array(mask, pa.bool_())

    return docs_with_letters.filter(is_recognised.asNondeterministic()(sanitize_text()))


def _balanced_sample(labelled_docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample the texts with the lowest expected rank by ``draw`` within their language.

    Only distinct, valid texts are ranked and counted, so duplicates cannot shrink their sample.
    """
    valid_docs = select_columns(
        labelled_docs, "lang", text=sanitize_text(), draw=uniform("text")
    ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    distinct_keys = materialize(valid_docs.select("lang", "draw").distinct())
    keys_with_counts = balanced_join(
        distinct_keys, distinct_keys.groupBy("lang").count(), "lang"
    )
    sampled_keys = keys_with_counts.orderBy(F.expr("draw * count"), "lang").limit(
        max_examples
    )
    sample = valid_docs.join(F.broadcast(sampled_keys), ["lang", "draw"], "left_semi")
    return sample.dropDuplicates(["lang", "draw"])


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _extract_features(text: str) -> np.ndarray:
    """Return a unit vector of the square roots of hashed byte 2- to 4-gram relative frequencies."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    codes = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    counts = np.zeros(_NUM_FEATURES, np.int64)
    ngrams = codes
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | codes[offset:]
        counts += np.bincount(
            ngrams * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
        )
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _fit_profile(examples: np.ndarray) -> np.ndarray:
    """Compute n-gram log odds, scaled so that random n-grams score -1 and the median example 1.

    Examples are scored leave-one-out. The profile is always smoothed with one pseudo-example of
    uniform n-gram frequencies, so a language with few examples gets a lenient profile.
    """

    def compute_log_odds(total: np.ndarray, count: int) -> np.ndarray:
        return np.log(
            (1 - _UNSEEN_FRACTION) * (_NUM_FEATURES * total + 1) / (count + 1)
            + _UNSEEN_FRACTION
        )

    frequencies = np.square(examples, dtype=np.float32)
    total = frequencies.sum(axis=0, dtype=np.float64)
    count = len(frequencies)
    reference_score = np.median(
        [row @ compute_log_odds(total - row, count - 1) for row in frequencies]
    )
    log_odds = compute_log_odds(total, count)
    reference_score = max(reference_score, _MIN_TRANSFER * (total @ log_odds) / count)
    scale = max(reference_score - log_odds.mean(), np.finfo(np.float32).eps)
    return (2 * (log_odds - log_odds.mean()) / scale - 1).astype(np.float32)


def _fit_svm(
    features: np.ndarray, positive_rows: np.ndarray, negative_rows: np.ndarray
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008) on unit vectors."""
    rows = np.concatenate([positive_rows, negative_rows])
    signs = [1.0] * len(positive_rows) + [-1.0] * len(negative_rows)
    duals = [0.0] * len(rows)
    weights = np.zeros(_NUM_FEATURES, np.float32)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(rows)):
            example = features[rows[index]].astype(np.float32)
            margin_violation = 1 - signs[index] * float(weights @ example)
            step = (
                min(max(duals[index] + margin_violation, 0.0), _SVM_PENALTY)
                - duals[index]
            )
            if step:
                duals[index] += step
                weights += step * signs[index] * example
    return weights

"""Select documents similar to a target corpus using importance resampling.

See Xie et al., "Data selection for language models via importance resampling" (2023). A
bag-of-n-grams model over hashed unigrams and bigrams is fitted to each of the target and raw
corpora. A document's weight is its likelihood ratio under the two models. Taking the top log
weights after adding Gumbel noise gives a weighted sample without replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.arrays import iter_bounded_batches, each_value
from hireloom.llm.corpus import select_id_and_text, uniform, sanitize_text
from hireloom.llm.ordering import with_rank
from hireloom.llm.runtime import ship_package
from hireloom.llm.shingles import hash_ngrams, hash_words
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import semi_join, disable_broadcast, sifted
from hireloom.sources.scratch import materialize

NUM_BUCKETS = 1 << 16

# Matches words and punctuation runs in UTF-8. Case is preserved, as all-caps is a quality signal.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def select_target_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return the texts whose ``doc_id`` is in ``target_ids``, without shuffling the rest."""
    ids = select_columns(target_ids, id="doc_id")
    flagged = sifted(docs.select("doc_id", "text"), "doc_id", ids, likely=F.lit(True))
    return semi_join(
        flagged.filter("likely").drop("likely"), "doc_id", disable_broadcast(ids)
    )


def count_ngrams(docs: DataFrame, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each task."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in iter_bounded_batches(batches):
            counts += np.bincount(
                np.concatenate(_extract_features(batch, num_buckets)),
                minlength=num_buckets,
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = select_columns(docs, text=sanitize_text()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target model is smoothed towards the raw one, so an empty target gives all texts weight 1.
    """
    target_counts = count_ngrams(target, num_buckets)
    raw_counts = count_ngrams(raw, num_buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_model = (target_counts + num_buckets * raw_model) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_model / raw_model)


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Compute ``n_features`` and ``log_weight`` per row; both are 0 for null or blank text."""
    ship_package(docs.sparkSession)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            doc_features = _extract_features(batch, len(log_ratios))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_features": [len(features) for features in doc_features],
                    "log_weight": [
                        log_ratios[features].sum() for features in doc_features
                    ],
                }
            )

    return select_id_and_text(docs).mapInArrow(
        compute_weights, "doc_id long, n_features long, log_weight double"
    )


def resample(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a Gumbel ``key``, a zero-based ``rank`` and a ``kept`` flag to each weighted row.

    The top ``k`` keys are kept, excluding texts with no features. The noise depends only on the
    seed and ``doc_id``, so the sample is deterministic. Duplicate rows get the same key and
    consecutive ranks, and rows with a null ID share the same noise.
    """
    gumbel = -F.log(-F.log(uniform(F.lit(seed), "doc_id")))
    keyed = select_columns(
        weights, "doc_id", "n_features", "log_weight", key=F.col("log_weight") + gumbel
    )
    is_blank = F.col("n_features") == 0
    ranked = with_rank(materialize(keyed), is_blank, F.desc("key"), "doc_id")
    return ranked.withColumn("kept", (F.col("rank") < k) & ~is_blank)


def _extract_features(batch: pa.RecordBatch, num_buckets: int) -> list[np.ndarray]:
    """Return the bucket indices of each text's unigrams and bigrams."""
    doc_features = []
    for text in each_value(batch["text"].cast(pa.binary())):
        unigrams = hash_words(_TOKEN_PATTERN.findall(text))
        doc_features.append(
            (np.concatenate([unigrams, hash_ngrams(unigrams, 2)]) % num_buckets).view(
                np.int64
            )
        )
    return doc_features

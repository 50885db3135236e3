"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

See Rong et al., "Fast and scalable distributed set similarity joins for big data analytics" (2017).
N-grams are ordered by their 63-bit hashes. The hash range is partitioned into fragments, which
splits each document into segments. A pair's overlap is computed per fragment and then summed, so no
task holds both documents in full. Candidate pairs are selected by lossless prefix, length,
positional and bitmap filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hireloom.functions.columns import coalesce_zero
from hireloom.llm.arrays import iter_bounded_batches, each_value, to_list_array
from hireloom.llm.corpus import (
    unique_column_name,
    select_id_and_text,
    deduplicate_by_key,
    find_duplicate_ids,
)
from hireloom.llm.linking import generate_candidate_pairs, cluster_buckets
from hireloom.llm.runtime import eager_shuffle_cleanup, ship_package
from hireloom.llm.shingles import HASH_RANGE, SHINGLE_WORDS, shingle_set
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import balanced_join, semi_join
from hireloom.operators.sieves import (
    bloom_filter_rows,
    split_by_bloom_filter,
    bloom_filter_if_large,
)
from hireloom.sources.scratch import materialize, materialized

NUM_FRAGMENTS = 8

# Percentage of a set read beyond its standard prefix, to prune documents that cannot have a match.
_WITNESS_PERCENT = 10
# Number of 64-bit words in a set's bitmap. This value never affects the results.
_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``words``-word shingles match if their Jaccard similarity is at least ``percent``%."""

    words: int = SHINGLE_WORDS
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of this size shares with any matching set."""
        return -(-size * self.percent // 100)

    def witnesses(self, size: np.ndarray) -> np.ndarray:
        """Return the extended prefix length minus the number of shingles a match may lack."""
        return -(-size * min(_WITNESS_PERCENT, self.percent) // 100)

    def reached(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Check whether ``overlap`` meets the similarity threshold for sets of the given sizes."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


class SimilarityGraph(NamedTuple):
    """Matching ``pairs`` of representatives, and each document's ``representative`` in ``members``.

    Each pair holds the ids ``one`` and ``other``, both set sizes and their ``overlap``. Documents
    with identical shingle sets are represented by their smallest id.
    """

    pairs: DataFrame
    members: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    fragments: int = NUM_FRAGMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's smallest id).

    Texts without words match nothing. Rows with the same id are treated as copies of one document
    and share its cluster. Rows with a null id match nothing and get a null ``component_id``.
    """
    ship_package(docs.sparkSession)
    with eager_shuffle_cleanup(docs.sparkSession):
        return _find_clusters(select_id_and_text(docs), similarity, fragments)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the smallest id in each `cluster_near_duplicates` cluster, and all rows with a null id.

    Rows that share an id are kept or dropped together, and are deduplicated by text. Only rows
    whose id is dropped or duplicated are shuffled.
    """
    dropped_id_col = unique_column_name(docs, "loser")
    dropped_ids = select_columns(
        cluster_near_duplicates(docs, similarity).filter("doc_id != component_id"),
        id="doc_id",
    )
    candidates, unaffected = split_by_bloom_filter(
        docs, "doc_id", materialize(dropped_ids.union(find_duplicate_ids(docs)))
    )
    with_id = candidates.filter(F.isnotnull("doc_id"))
    retained = with_id.join(
        dropped_ids.toDF(dropped_id_col),
        F.col("doc_id") == F.col(dropped_id_col),
        "left_anti",
    )
    deduplicated = deduplicate_by_key(retained, "doc_id", F.sha2("text", 256))
    return unaffected.union(candidates.filter(F.isnull("doc_id"))).union(deduplicated)


def build_similarity_graph(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    fragments: int = NUM_FRAGMENTS,
) -> SimilarityGraph:
    """Run the similarity self-join and return every matching pair of distinct shingle sets.

    Near-duplicates of a text all match each other, so the number of pairs grows quadratically.
    If only the clusters are needed, `cluster_near_duplicates` finds them with linear work.
    """
    ship_package(docs.sparkSession)
    with eager_shuffle_cleanup(docs.sparkSession):
        index = _build_index(select_id_and_text(docs), similarity, fragments)
    candidates = generate_candidate_pairs(
        index.entries, partial(_passes_positional_filter, similarity)
    )
    members = balanced_join(index.profiles, index.classes, "digest")
    return SimilarityGraph(
        _verify_candidate_pairs(index.segments, similarity, candidates),
        select_columns(members, "doc_id", representative=F.coalesce("id", "doc_id")),
    )


class _PrefixIndex(NamedTuple):
    profiles: DataFrame
    classes: DataFrame
    segments: DataFrame
    entries: DataFrame


def _build_index(
    texts: DataFrame, similarity: SimilarityConfig, fragments: int
) -> _PrefixIndex:
    profiles = materialize(_build_set_profiles(texts, similarity))
    # Documents with identical shingle sets are represented by their smallest id.
    classes = materialize(
        _prune_unmatchable_docs(profiles)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"))
    )
    representatives = semi_join(
        bloom_filter_rows(texts, "doc_id", classes), "doc_id", classes
    )
    segments = materialize(
        _segments(deduplicate_by_key(representatives, "doc_id"), similarity, fragments)
    )
    return _PrefixIndex(
        profiles,
        classes,
        segments,
        materialize(_build_prefix_entries(segments, similarity)),
    )


@materialized
def _find_clusters(
    texts: DataFrame, similarity: SimilarityConfig, fragments: int
) -> DataFrame:
    index = _build_index(texts, similarity, fragments)
    verify = partial(_verify_candidate_pairs, index.segments, similarity)
    labels = cluster_buckets(
        index.entries, partial(_passes_positional_filter, similarity), verify
    )
    members = balanced_join(
        index.profiles, index.classes.join(labels, "id", "left"), "digest"
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("component", "id", "doc_id"))
    return select_columns(members, "doc_id", n_shingles="size", component_id=component)


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    """Yield the document ids, shingle sets and set sizes for each size-bounded batch."""
    for batch in iter_bounded_batches(batches):
        shingle_sets = [
            shingle_set(text, shingle_words)
            for text in each_value(batch["text"].cast(pa.binary()))
        ]
        yield batch["doc_id"], shingle_sets, np.array(
            [len(ngrams) for ngrams in shingle_sets], np.int64
        )


def _build_set_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's ``size``, ``digest``, extended prefix (``head``) and ``spare`` count.

    ``spare`` is the maximum number of prefix n-grams that can be missing from a matching set's
    prefix. Given two matching sets, take the one whose prefix ends first in the n-gram order. At
    least `SimilarityConfig.witnesses` of its prefix n-grams are also in the other's prefix, and its
    size is at least the other's minimum overlap.
    """

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingle_sets, sizes in _iter_shingle_sets(
            batches, similarity.words
        ):
            min_overlaps = similarity.least_overlap(sizes)
            prefix_lengths = sizes - min_overlaps + similarity.witnesses(sizes)
            prefixes = [
                ngrams[:length]
                for ngrams, length in zip(shingle_sets, prefix_lengths, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "size": sizes,
                    "digest": [xxh3_128_digest(ngrams) for ngrams in shingle_sets],
                    "head": to_list_array(prefixes, np.int64),
                    "spare": prefix_lengths - similarity.witnesses(min_overlaps),
                }
            )

    schema = "doc_id long, size long, digest binary, head array<long>, spare long"
    return texts.mapInArrow(compute_profiles, schema)


def _prune_unmatchable_docs(profiles: DataFrame) -> DataFrame:
    """Keep documents with at most ``spare`` prefix n-grams that occur in no other prefix."""
    profiles = profiles.filter(F.isnotnull("doc_id") & (F.col("size") > 0))
    unique_ngram_counts = (
        select_columns(profiles, "doc_id", gram=F.explode("head"))
        .groupBy("gram")
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .count()
    )
    return profiles.join(unique_ngram_counts, "doc_id", "left").filter(
        coalesce_zero("count") <= F.col("spare")
    )


def _parity_bitmap(ngrams: np.ndarray) -> np.ndarray:
    """Build a bitmap in which a bit is set if an odd number of n-grams hash to it."""
    num_bits = 64 * _BITMAP_WORDS
    return np.packbits(np.bincount(ngrams % num_bits, minlength=num_bits) & 1).view(
        np.int64
    )


def _segments(
    texts: DataFrame, similarity: SimilarityConfig, fragments: int
) -> DataFrame:
    """Split each document's ``grams`` into one row per ``fragment`` of the hash range.

    Every row has the ``size`` of the full set. The first fragment also has the full set's ``bitmap``.
    """
    boundaries = np.array(
        [HASH_RANGE // fragments * n for n in range(1, fragments)], np.int64
    )

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingle_sets, sizes in _iter_shingle_sets(
            batches, similarity.words
        ):
            segments = [
                segment
                for ngrams in shingle_sets
                for segment in np.split(ngrams, ngrams.searchsorted(boundaries))
            ]
            row_indices, fragment_ids = np.divmod(np.arange(len(segments)), fragments)
            bitmaps = [
                s[:0] if n else _parity_bitmap(s)
                for s in shingle_sets
                for n in range(fragments)
            ]
            yield pa.record_batch(
                {
                    "id": doc_ids.take(row_indices),
                    "size": sizes[row_indices],
                    "fragment": fragment_ids,
                    "grams": to_list_array(segments, np.int64),
                    "bitmap": to_list_array(bitmaps, np.int64),
                }
            )

    schema = "id long, size long, fragment long, grams array<long>, bitmap array<long>"
    return texts.mapInArrow(split_into_segments, schema)


def _build_prefix_entries(
    segments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index the shared n-grams in each set's prefix, with n-grams ordered rarest first.

    Any two matching sets have a prefix n-gram in common. Frequent phrases and boilerplate sort
    last, so they do not produce candidate pairs for documents that otherwise differ.
    """
    postings = select_columns(segments, "id", "size", bucket=F.explode("grams"))
    shared_ngrams = postings.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("id").orderBy(
        F.desc("count"), F.desc("bucket")
    )
    ranked = balanced_join(
        postings, shared_ngrams.hint("shuffle_hash"), "bucket", "inner"
    ).withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
    size = F.col("size")
    remaining = F.col("remaining")
    traits = F.struct((size - remaining).alias("skipped"), size)
    prefixes = ranked.filter(similarity.reached(remaining, size, remaining))
    return select_columns(prefixes, "bucket", "id", traits=traits)


def _passes_positional_filter(
    similarity: SimilarityConfig, one: Column, other: Column
) -> Column:
    """Check whether two sets could match, assuming the current n-gram is the rarest they share."""
    max_overlap = F.least(
        one["size"] - one["skipped"], other["size"] - other["skipped"]
    )
    return similarity.reached(max_overlap, one["size"], other["size"])


def _apply_bitmap_filter(
    segments: DataFrame, similarity: SimilarityConfig, pairs: DataFrame
) -> DataFrame:
    """Keep the pairs that could still match given the Hamming distance between their bitmaps.

    Each differing bit implies an n-gram that is in only one of the sets, which bounds the overlap.
    See Sandes et al., "Bitmap filter: speeding up exact set similarity joins" (2020).
    """
    bitmaps = segments.filter("fragment = 0")
    joined = pairs.join(
        select_columns(bitmaps, other="id", their_size="size", theirs="bitmap"), "other"
    ).join(select_columns(bitmaps, one="id", our_size="size", ours="bitmap"), "one")
    hamming_distance_sql = " + ".join(
        f"bit_count(ours[{n}] ^ theirs[{n}])" for n in range(_BITMAP_WORDS)
    )
    max_overlap = F.expr(f"(our_size + their_size - ({hamming_distance_sql})) div 2")
    could_match = similarity.reached(
        max_overlap, F.col("our_size"), F.col("their_size")
    )
    return joined.filter(could_match).select(*pairs.columns)


def _verify_candidate_pairs(
    segments: DataFrame, similarity: SimilarityConfig, pairs: DataFrame
) -> DataFrame:
    """Keep the pairs whose overlap, summed across fragments, meets the similarity threshold.

    ``one`` can be heavily skewed. It is joined last, when the rows have their actual size and
    adaptive query execution can split the partitions evenly. N-grams are shuffled only for pairs
    that pass the bitmap filter.
    """
    pairs = materialize(_apply_bitmap_filter(segments, similarity, pairs))

    def select_side_segments(side: str) -> DataFrame:
        filtered_segments = bloom_filter_if_large(
            segments, "id", select_columns(pairs, id=side).distinct()
        )
        aliases = {side: "id", f"{side}_size": "size", f"{side}_grams": "grams"}
        return select_columns(filtered_segments, "fragment", **aliases)

    right_segments = select_side_segments("other")
    left_segments = select_side_segments("one")
    partial_overlap = F.array_size(F.array_intersect("one_grams", "other_grams"))
    return (
        pairs.join(right_segments, "other")
        .join(left_segments, ["one", "fragment"])
        .groupBy(*pairs.columns, "one_size", "other_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(
            similarity.reached(F.col("overlap"), F.col("one_size"), F.col("other_size"))
        )
    )

"""Exact deduplication using salted multi-stage aggregation to avoid skew from repeated texts.

Texts are duplicates if they are identical after ASCII lowercasing. Every stage groups by both the
digest and the full content, so the digest only affects partitioning and a hash collision cannot
merge two different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.corpus import (
    unique_column_name,
    deduplicate_by_key,
    find_duplicate_ids,
)
from hireloom.llm.runtime import eager_shuffle_cleanup
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import balanced_join, without
from hireloom.operators.sieves import split_by_bloom_filter
from hireloom.sources.scratch import materialize

Digest = Callable[[Column], Column]

SALTS = 256


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def mark_duplicates(
    docs: DataFrame, *, salts: int = SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    The largest id in each duplicate group is kept; null and empty texts are treated as equal.
    Identical rows each count towards the group size and get the same result. A null id is kept only
    if the group has no other id.
    """
    contents = _contents(docs, digest)
    groups = _materialize_duplicate_groups(contents, salts)
    collisions = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if collisions.isEmpty():
        # The aggregation compared full texts and found no collisions, so digest is a safe join key.
        marked = balanced_join(contents.drop("content"), groups, "digest")
    else:
        marked = balanced_join(
            contents, _winners(contents, salts), ["digest", "content"]
        )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return select_columns(
        marked, "doc_id", "keep_id", "group_size", kept=is_kept, digest="digest"
    )


def drop_duplicates(docs: DataFrame, *, salts: int = SALTS) -> DataFrame:
    """Deduplicate ``docs`` by text, retaining the row that `mark_duplicates` marks as kept.

    Identical rows collapse to one, as do rows of a text that only has null ids. Different texts
    that share an id are evaluated independently. Kept rows with a unique id are not shuffled.
    """
    groups = _materialize_duplicate_groups(_contents(docs, sha256), salts)
    unmatched_ids = without(
        select_columns(docs, id="doc_id").distinct(), "id", groups, by="keep_id"
    )
    candidates, unique_docs = split_by_bloom_filter(
        docs, "doc_id", materialize(unmatched_ids.union(find_duplicate_ids(docs)))
    )
    key_col = unique_column_name(docs, "key")
    keyed = candidates.withColumn(
        key_col, F.concat_ws(":", "doc_id", sha256(_normalized_text()))
    )
    keep_keys = groups.select(F.concat_ws(":", "keep_id", "digest").alias(key_col))
    matched = keyed.join(keep_keys, keyed[key_col] == keep_keys[key_col], "left_semi")
    return unique_docs.union(deduplicate_by_key(matched, key_col).drop(key_col))


def _normalized_text() -> Column:
    return F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)


def _contents(docs: DataFrame, digest: Digest) -> DataFrame:
    contents = select_columns(docs, "doc_id", content=_normalized_text())
    return contents.withColumn("digest", digest(F.col("content")))


def _winners(contents: DataFrame, salts: int) -> DataFrame:
    """Return the largest id and the row count for each distinct text.

    All rows in a partition share a salt, so the partial aggregation removes duplicates within the
    partition before the shuffle. Partitions with the same salt are merged next, leaving at most
    ``salts`` rows per text for the final aggregation.
    """
    salted = (
        contents.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return salted.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _materialize_duplicate_groups(contents: DataFrame, salts: int) -> DataFrame:
    with eager_shuffle_cleanup(contents.sparkSession):
        return materialize(_winners(contents, salts).drop("content"))

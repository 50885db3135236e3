"""Bottom-k MinHash sketches: the ``k`` smallest hashes of a text's word shingles.

See Broder (1997) for resemblance and containment, and Beyer et al. (2007) for the distinct count.
A sketch is a sorted array of longs. A sketch with fewer than ``k`` entries contains the full set,
so estimates using only such sketches are exact. Otherwise the error is about ``1 / sqrt(k)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName, coalesce_empty_array
from hireloom.llm.arrays import each_value, to_list_array
from hireloom.llm.corpus import unique_column_name, sanitize_text
from hireloom.llm.runtime import ship_package
from hireloom.llm.shingles import HASH_RANGE, SHINGLE_WORDS, shingle_set

SKETCH_SIZE = 128

_MERGE_SALTS = 256


def compute_sketch(
    text: ColumnOrName, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's sketch. It depends only on that text and is empty if there are no words."""
    ship_package()

    @F.arrow_udf("array<long>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_set(text, shingle_size)
            for text in each_value(texts.cast(pa.binary()))
        )
        return to_list_array([hashes[:k].copy() for hashes in shingle_sets], np.int64)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the result.
    return bottom_k.asNondeterministic()(sanitize_text(text))


def compare_texts(df: DataFrame, **other_texts: ColumnOrName) -> DataFrame:
    """Add the ``fingerprint`` and ``distinct_shingles`` of ``text`` and compare it to other texts.

    Each keyword argument names another text in the row and adds ``<name>_fingerprint``,
    ``near_<name>`` (`resemblance`) and ``kept_in_<name>`` (`containment`), overwriting existing
    columns with those names. Null text is treated as empty, texts are never truncated, and rows are
    processed independently.
    """
    sketch_col = unique_column_name(df, "sketch")
    other_cols = {
        name: unique_column_name(df, f"sketch_of_{name}") for name in other_texts
    }
    other_sketches = {
        other_cols[name]: compute_sketch(text) for name, text in other_texts.items()
    }
    output_cols = {
        "fingerprint": sketch_to_json(sketch_col),
        "distinct_shingles": distinct_shingles(sketch_col),
    }
    for name, other_col in other_cols.items():
        output_cols[f"{name}_fingerprint"] = sketch_to_json(other_col)
        output_cols[f"near_{name}"] = resemblance(sketch_col, other_col)
        output_cols[f"kept_in_{name}"] = containment(sketch_col, other_col)
    with_sketches = df.withColumns(
        {sketch_col: compute_sketch("text"), **other_sketches}
    )
    return with_sketches.withColumns(output_cols).drop(sketch_col, *other_sketches)


def merged(left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union. Here and below, null counts as empty."""
    return F.slice(
        F.sort_array(
            F.array_union(coalesce_empty_array(left), coalesce_empty_array(right))
        ),
        1,
        k,
    )


def merge_sketches(
    df: DataFrame, key_cols: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column per key, for example to get the sketch of an entire source.

    Merging the chunks of a text gives exactly its sketch if they overlap by one word less than the
    shingle size. Hashes are first reduced to the bottom ``k`` per salted partition, so no single
    task sorts all hashes of a hot key.
    """
    hash_col, salt_col, rank_col = (
        unique_column_name(df, name) for name in ("value", "salt", "rank")
    )
    hashes = df.select(*key_cols, F.explode_outer("sketch").alias(hash_col)).distinct()
    hashes = hashes.withColumn(salt_col, F.col(hash_col) % _MERGE_SALTS)
    for partition_cols in ([*key_cols, salt_col], key_cols):
        window = Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last(hash_col))
        hashes = hashes.withColumn(rank_col, F.rank().over(window)).filter(
            F.col(rank_col) <= k
        )
    return hashes.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(hash_col)).alias("sketch")
    )


def resemblance(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    sample_size = _count_sampled_hashes(
        F.array_union(coalesce_empty_array(left), coalesce_empty_array(right)),
        _sampling_threshold(left, right, k),
    )
    return F.coalesce(
        F.try_divide(_intersection_size(left, right), sample_size), F.lit(1.0)
    )


def containment(
    part: ColumnOrName, whole: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``part`` that are in ``whole``; 1 if ``part`` is empty.

    Returns null if ``whole`` is so much larger that its sketch lies entirely below that of ``part``.
    """
    sample_size = _count_sampled_hashes(
        coalesce_empty_array(part), _sampling_threshold(part, whole, k)
    )
    estimate = F.try_divide(_intersection_size(part, whole), sample_size)
    return F.when(F.array_size(coalesce_empty_array(part)) == 0, 1.0).otherwise(
        estimate
    )


def distinct_shingles(sketch: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles."""
    estimate = F.try_divide(F.lit((k - 1) * float(HASH_RANGE)), F.get(sketch, k - 1))
    return F.coalesce(
        estimate, F.array_size(coalesce_empty_array(sketch)).cast("double")
    )


def sketch_to_json(sketch: ColumnOrName) -> Column:
    """Serialize the sketch as a JSON array, for text-only stores."""
    return F.to_json(coalesce_empty_array(sketch))


def _intersection_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.array_size(
        F.array_intersect(coalesce_empty_array(left), coalesce_empty_array(right))
    )


def _sampling_threshold(left: ColumnOrName, right: ColumnOrName, k: int) -> Column:
    """Return the hash value up to which both sketches contain every element of their sets."""
    return F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(HASH_RANGE - 1))


def _count_sampled_hashes(hashes: Column, threshold: Column) -> Column:
    return F.array_size(F.filter(hashes, lambda value: value <= threshold))

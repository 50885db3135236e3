"""Find connected components of similar items without comparing all pairs in a bucket.

Two items can be similar only if they share a bucket and their ``traits`` in it are compatible. To
find the components, it is enough to compare items that are not yet known to be connected:

1. Compare each bucket's items with one pivot. This takes linear work and connects a cluster of
   near-duplicates. Repeat with new pivots while that eliminates enough unresolved pairs.
2. Pair the items outside their bucket's largest component with every compatible item in another
   component. Verify one pair per component first, then all pairs that are still disconnected, so
   no edge that would merge two components is missed.

`label_components` materializes the candidate pairs of step 2, which works well when the traits
prune most of them. When false positives are common, `run_pivot_rounds` and `resolve_pairs_locally`
produce the same components without materializing the candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.columns import named
from hireloom.operators.components import merge_components
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import (
    balanced_join,
    get_block_size,
    lookup,
    disable_broadcast,
    repartition_for_fanout,
)
from hireloom.session import get_shuffle_partitions, task_rows
from hireloom.sources.scratch import materialize, materialized

CompatibilityPredicate = Callable[[Column, Column], Column]
PairVerifier = Callable[[DataFrame], DataFrame]

# Pivoting stops when the unresolved pairs per entry drop to the minimum, or a round leaves at least
# the stall ratio of them unresolved. With few pairs per component, all are verified in one pass.
# None of these values affects the results.
_MIN_PAIRS_PER_ENTRY = 16
_STALL_RATIO = 0.7
_PAIRS_PER_GROUP_THRESHOLD = 4
_BATCH_GROWTH_FACTOR = 16


def cluster_buckets(
    entries: DataFrame, is_compatible: CompatibilityPredicate, verify: PairVerifier
) -> DataFrame:
    """Label each ``id`` that `label_components` connects with the smallest id in its ``component``."""
    labels = label_components(entries, is_compatible, verify)
    component_stats = labels.groupBy("component").agg(
        *named(smallest=F.min("id"), size=F.count("*"))
    )
    clustered = balanced_join(
        labels, component_stats.filter("size > 1"), "component", "inner"
    )
    return select_columns(clustered, "id", component="smallest")


def label_components(
    entries: DataFrame, is_compatible: CompatibilityPredicate, verify: PairVerifier
) -> DataFrame:
    """Label each ``id`` with the id of an arbitrary member of its ``component``.

    ``entries`` is a materialized table of ``bucket``, ``id`` and ``traits``; the entry with the
    lowest traits is a bucket's first pivot. ``is_compatible`` is a symmetric predicate on two
    traits. ``verify`` keeps the rows whose ids ``one`` and ``other`` are actually similar, and
    preserves all their columns.
    """
    labels = entries.select("id").distinct().withColumn("component", F.col("id"))
    unresolved = entries.withColumn("component", F.col("id"))
    prev_n_unresolved_pairs = float("inf")
    for iteration in count():
        labels = _merge_labels(
            labels,
            verify(_pivot_pairs(_with_pivots(unresolved, iteration, is_compatible))),
        )
        unresolved = materialize(_find_unresolved_entries(unresolved, labels))
        n_entries, n_unresolved_pairs = unresolved.agg(
            F.count("*"), F.sum("open_pairs")
        ).first()
        if not n_entries:
            return labels
        if not _should_continue_pivoting(
            n_entries, n_unresolved_pairs, prev_n_unresolved_pairs
        ):
            break
        prev_n_unresolved_pairs = n_unresolved_pairs
    return _verify_and_merge(
        labels, materialize(_find_unresolved_pairs(unresolved, is_compatible)), verify
    )


def run_pivot_rounds(
    entries: DataFrame, is_compatible: CompatibilityPredicate, verify: PairVerifier
) -> tuple[DataFrame, DataFrame]:
    """Run the pivot phase of `label_components` and return the labels and unresolved entries.

    Each pivot is checked against its whole bucket and then removed from it, which resolves every
    bucket of size two.
    """
    labels = entries.select("id").distinct().withColumn("component", F.col("id"))
    unresolved = entries.withColumn("component", F.col("id"))
    prev_n_unresolved_pairs = float("inf")
    for iteration in count():
        non_pivots = materialize(
            _with_pivots(unresolved, iteration, is_compatible).filter("id != pivot_id")
        )
        labels = _merge_labels(labels, verify(_pivot_pairs(non_pivots)))
        unresolved = materialize(_find_unresolved_entries(non_pivots, labels))
        n_entries, n_unresolved_pairs = unresolved.agg(
            F.count("*"), F.sum("open_pairs")
        ).first()
        if not n_entries or not _should_continue_pivoting(
            n_entries, n_unresolved_pairs, prev_n_unresolved_pairs
        ):
            break
        prev_n_unresolved_pairs = n_unresolved_pairs
    return labels, unresolved


def resolve_pairs_locally(
    labels: DataFrame,
    unresolved: DataFrame,
    details: DataFrame,
    similar: CompatibilityPredicate,
) -> DataFrame:
    """Complete the labels from `run_pivot_rounds`, verifying each pair once in the task that joins it.

    ``details`` is a materialized table of each unresolved ``id``, its ``weight`` (its size measured
    in narrow rows) and any other columns. These are added as fields of the traits, on which
    ``similar`` makes the final decision.

    Tasks emit only matching pairs (edges). Each pair is hashed to one of several batches of
    increasing size, and is skipped if its items are already connected by then. The expected number
    of edges per batch is therefore linear in the number of items (Karger, Klein and Tarjan, 1995).
    Items that all fall just short of matching still take quadratic time.
    """
    n_entries, n_unresolved_pairs = unresolved.agg(
        F.count("*"), F.sum("open_pairs")
    ).first()
    batch_bounds = [0, 1]
    while (
        n_entries
        and n_unresolved_pairs > batch_bounds[-1] * _MIN_PAIRS_PER_ENTRY * n_entries
    ):
        batch_bounds.append(batch_bounds[-1] * _BATCH_GROWTH_FACTOR)

    def is_match_in_batch(start: int, end: int, left: Column, right: Column) -> Column:
        ids = left["id"], right["id"]
        pair_hash = F.pmod(
            F.xxhash64(F.least(*ids), F.greatest(*ids)), F.lit(batch_bounds[-1])
        )
        shares_earlier_bucket = F.arrays_overlap(left["earlier"], right["earlier"])
        return (
            pair_hash.between(start, end - 1)
            & ~shares_earlier_bucket
            & similar(left, right)
        )

    for start, end in pairwise(batch_bounds):
        if start:
            unresolved = materialize(_find_unresolved_entries(unresolved, labels))
        labels = _merge_labels(
            labels,
            _find_edges_locally(
                unresolved, details, partial(is_match_in_batch, start, end)
            ),
        )
    return labels


def generate_candidate_pairs(
    entries: DataFrame, is_compatible: CompatibilityPredicate
) -> DataFrame:
    """Return the distinct pairs of compatible items in a bucket, with the smaller id as ``one``."""
    singletons = entries.withColumns({"component": F.col("id"), "open_pairs": F.lit(1)})
    return _find_unresolved_pairs(singletons, is_compatible).select("one", "other")


def generate_tiled_pairs(
    entries: DataFrame, is_compatible: CompatibilityPredicate, weight: str = "1"
) -> DataFrame:
    """Pair compatible unresolved items in different components, for high-cardinality traits.

    A large bucket's pairs are split into tiles that run in separate tasks, and the traits are
    dropped before the pairs are shuffled. Each entry counts as ``weight`` rows. Because entries are
    replicated per tile, a bucket's tile count is capped at roughly the number of shuffle
    partitions, unless memory limits require more.
    """
    size = F.count("*")
    is_outside_largest = F.col("open_pairs") > 0
    balanced_tile_side = F.sqrt(
        F.sum("open_pairs") / get_shuffle_partitions(entries.sparkSession)
    )
    tile_side = F.greatest(
        get_block_size(entries) / F.avg(F.expr(weight)), balanced_tile_side, F.lit(1)
    )
    min_slices_for_memory = F.least(
        F.sum(F.expr(weight)) / task_rows(entries.sparkSession), size
    )
    grids = entries.groupBy("bucket").agg(
        F.greatest(F.ceil(F.count_if(is_outside_largest) / tile_side), F.lit(1)).alias(
            "bands"
        ),
        F.ceil(F.greatest(size / tile_side, min_slices_for_memory)).alias("slices"),
    )

    def assign_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count_col))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    tiled = balanced_join(entries, grids, "bucket", "inner")
    left = select_columns(
        tiled.filter(is_outside_largest),
        "*",
        band=assign_salt("bands"),
        slice=explode_salts("slices"),
    )
    right = _as_pair_right_side(
        tiled,
        band=explode_salts("bands"),
        slice=assign_salt("slices"),
        inside=~is_outside_largest,
    )
    join_keys = ["bucket", "band", "slice"]
    is_canonical_order = F.col("inside") | (F.col("component") < F.col("their_group"))
    joined = repartition_for_fanout(left, *join_keys).join(
        disable_broadcast(repartition_for_fanout(right, *join_keys)), join_keys
    )
    return _distinct_pairs(
        joined.filter(
            is_canonical_order & is_compatible(F.col("traits"), F.col("their_traits"))
        )
    )


@materialized
def _find_edges_locally(
    entries: DataFrame, details: DataFrame, similar: CompatibilityPredicate
) -> DataFrame:
    """Run `generate_tiled_pairs` on traits enriched with item details and ``earlier`` buckets."""
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    traits = F.struct("traits.*", *details.columns, "earlier")
    enriched = (
        entries.withColumn("earlier", F.collect_list("bucket").over(preceding_window))
        .join(disable_broadcast(details), "id")
        .withColumn("traits", traits)
    )
    return generate_tiled_pairs(materialize(enriched), similar, "traits.weight")


def _should_continue_pivoting(
    n_entries: int, n_unresolved_pairs: int, prev_n_unresolved_pairs: float
) -> bool:
    return (
        _MIN_PAIRS_PER_ENTRY * n_entries
        < n_unresolved_pairs
        < _STALL_RATIO * prev_n_unresolved_pairs
    )


def _with_pivots(
    entries: DataFrame, iteration: int, is_compatible: CompatibilityPredicate
) -> DataFrame:
    """Join each entry to its bucket's pivot and flag the pairs to verify in ``to_compare``."""
    sort_key = F.xxhash64(F.lit(iteration), "id") if iteration else F.col("traits")
    candidate = F.struct(sort_key.alias("preference"), "id", "traits", "component")
    pivots = entries.groupBy("bucket").agg(F.min(candidate).alias("pivot"))
    is_disconnected = F.col("component") != F.col("pivot.component")
    return select_columns(
        balanced_join(entries, pivots, "bucket", "inner"),
        *entries.columns,
        pivot_id="pivot.id",
        pivot_group="pivot.component",
        to_compare=is_disconnected
        & is_compatible(F.col("pivot.traits"), F.col("traits")),
    )


def _pivot_pairs(entries_with_pivots: DataFrame) -> DataFrame:
    component_cols = {"one_group": "pivot_group", "other_group": "component"}
    return select_columns(
        entries_with_pivots.filter("to_compare"),
        one="pivot_id",
        other="id",
        **component_cols,
    ).distinct()


def _find_unresolved_entries(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the entries of buckets that still contain more than one component.

    ``open_pairs`` is 0 for the bucket's largest component, and the bucket's ``size`` otherwise.
    """
    labelled = balanced_join(entries.select("bucket", "id", "traits"), labels, "id")
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .filter(F.col("size") > F.col("largest.count"))
    )
    is_outside_largest = F.col("component") != F.col("largest.component")
    return select_columns(
        balanced_join(labelled, unresolved_buckets, "bucket", "inner"),
        *labelled.columns,
        "size",
        open_pairs=F.when(is_outside_largest, F.col("size")).otherwise(0),
    )


def _find_unresolved_pairs(
    entries: DataFrame, is_compatible: CompatibilityPredicate
) -> DataFrame:
    """Return the distinct compatible pairs of items in different components, lower component first.

    Distinct traits are joined first, to avoid a cross product of incompatible items.
    """
    left = entries.filter(F.col("open_pairs") > 0)
    right = _as_pair_right_side(entries)
    compatible_traits = balanced_join(
        right.select("bucket", "their_traits").distinct(),
        left.select("bucket", "traits").distinct(),
        "bucket",
        "inner",
    ).filter(is_compatible(F.col("traits"), F.col("their_traits")))
    joined = (
        left.join(compatible_traits, ["bucket", "traits"])
        .join(right, ["bucket", "their_traits"])
        .filter(F.col("component") != F.col("their_group"))
    )
    return _distinct_pairs(joined)


def _as_pair_right_side(entries: DataFrame, **extra_cols: Column) -> DataFrame:
    aliases = {"their_traits": "traits", "their_id": "id", "their_group": "component"}
    return select_columns(entries, "bucket", **aliases, **extra_cols)


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    left = F.struct(*named(group="component", id="id"))
    right = F.struct(*named(group="their_group", id="their_id"))
    ordered_pairs = select_columns(
        joined, low=F.least(left, right), high=F.greatest(left, right)
    )
    component_cols = {"one_group": "low.group", "other_group": "high.group"}
    return select_columns(
        ordered_pairs, one="low.id", other="high.id", **component_cols
    ).distinct()


def _verify_and_merge(
    labels: DataFrame, pairs: DataFrame, verify: PairVerifier
) -> DataFrame:
    n_pairs, n_components = pairs.agg(
        F.count("*"), F.approx_count_distinct("other_group")
    ).first()
    if n_pairs > _PAIRS_PER_GROUP_THRESHOLD * n_components:
        min_pair = F.min(F.struct("one_group", "one", "other")).alias("scout")
        representative_pairs = (
            pairs.groupBy("other_group").agg(min_pair).select("other_group", "scout.*")
        )
        labels = _merge_labels(labels, verify(representative_pairs))
        pairs = (
            pairs.select("one", "other")
            .transform(lookup, "one", labels, one_group="component")
            .transform(lookup, "other", labels, other_group="component")
            .filter("one_group != other_group")
        )
    return _merge_labels(labels, verify(pairs))


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    return merge_components(
        labels, select_columns(edges, one="one_group", other="other_group")
    )

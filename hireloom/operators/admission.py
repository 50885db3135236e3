"""First-come, first-served conflict resolution for requests that claim multiple resources.

Processed in order, a request is accepted if no earlier accepted request holds any of its claims. A
rejected request holds nothing, so a single ranking is not enough. The accepted requests are the
greedy maximal independent set of the conflict graph; see Blelloch, Fineman and Shun, "Greedy
sequential maximal independent set and matching are parallel on average" (SPAA 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import named, coalesce_zero
from hireloom.operators.components import connected_components
from hireloom.operators.frames import select_columns, union_all
from hireloom.operators.joins import (
    balanced_join,
    lookup,
    semi_join,
    disable_broadcast,
    repartition_for_fanout,
    without,
)
from hireloom.operators.running import with_position
from hireloom.session import get_shuffle_partitions, task_rows
from hireloom.sources.scratch import materialize

# An iteration that leaves more than this fraction of requests pending has stalled on conflict chains.
_STALL_RATIO = 0.5


def find_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the ``id`` of each rejected request, given unique, sortable ids and their ``claims``.

    Each iteration accepts the requests that are earliest on all their claims and rejects those that
    conflict with them. This resolves a claim in one step regardless of contention, but advances
    along a chain of conflicts only one link at a time. If progress stalls, the connected components
    are labelled and numbered once, and each is processed sequentially within a task, in bounded
    batches. The remaining requests are also processed sequentially once they fit in one task.
    """
    max_task_rows = task_rows(requests.sparkSession)
    pending = requests.select("id", "claims")
    rejected_dfs, pending_count = [], None
    while True:
        contested = materialize(_find_contested_requests(pending))
        rejected_dfs.append(contested.where("beaten").select("id"))
        pending = materialize(semi_join(pending, "id", contested.where("NOT beaten")))
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count <= max_task_rows:
            break
        if previous_count is not None and pending_count > previous_count * _STALL_RATIO:
            return union_all(
                [
                    *rejected_dfs,
                    *_resolve_batches(_assign_batches(pending, max_task_rows)),
                ]
            )
    if pending_count:
        rejected_dfs.append(
            _resolve_sequentially(pending.withColumn("chain", F.lit(0)).coalesce(1))
        )
    return union_all(rejected_dfs)


def _find_conflicts(requests: DataFrame) -> DataFrame:
    """Pair each ``id`` with the earliest request (``rival``) on each claim where it is not first."""
    claims = select_columns(requests, "id", claim=F.explode("claims"))
    contested = claims.groupBy("claim").agg(
        F.min("id").alias("rival"), F.max("id").alias("last")
    )
    # Spark's size estimate assumes one claim per request, so it would broadcast all the claims.
    contested = disable_broadcast(contested.where("rival < last"))
    conflicts = balanced_join(claims, contested, "claim", "inner")
    return conflicts.where("rival < id").select("id", "rival")


def _find_contested_requests(requests: DataFrame) -> DataFrame:
    """Return requests that have a ``rival``, flagged ``beaten`` if any rival has none of its own."""
    conflicts = materialize(_find_conflicts(requests))
    return (
        lookup(
            conflicts, "rival", conflicts.select("id").distinct(), opposed_rival="id"
        )
        .groupBy("id")
        .agg(F.bool_or(F.isnull("opposed_rival")).alias("beaten"))
    )


def _assign_batches(requests: DataFrame, batch_size: int) -> DataFrame:
    """Add each request's connected component (``chain``) and batch number in it (``stretch``)."""
    components = connected_components(
        select_columns(_find_conflicts(requests), one="rival", other="id")
    )
    labelled = materialize(
        select_columns(
            requests.join(components, "id"), "id", "claims", chain="component"
        )
    )
    batch_number = F.expr(f"(position - 1) div {batch_size}")
    batched = select_columns(
        with_position(labelled, ["chain"], "id"),
        *labelled.columns,
        stretch=batch_number,
    )
    return _materialize_by_batch(batched)


def _materialize_by_batch(rows: DataFrame) -> DataFrame:
    """Materialize the rows sorted by batch, so that reading one batch can skip the others."""
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), "stretch", "id"
    )
    return materialize(partitioned.sortWithinPartitions("stretch"))


def _resolve_batches(requests: DataFrame) -> Iterator[DataFrame]:
    """Yield the rejected ids of each batch in order, processing all components in parallel.

    Only granted claims that a later batch requests are carried forward, so the cost of a batch does
    not grow with the number of batches before it.
    """
    claims = select_columns(requests, "id", "stretch", claim=F.explode("claims"))
    spans = claims.groupBy("claim").agg(
        *named(first=F.min("stretch"), last=F.max("stretch"))
    )
    multi_batch_spans = disable_broadcast(spans.where("first < last"))
    cross_batch_claims = _materialize_by_batch(
        balanced_join(claims, multi_batch_spans, "claim", "inner")
    )
    held_claims = cross_batch_claims.limit(0)
    for batch_number in range(
        requests.agg(coalesce_zero(F.max("stretch") + 1)).first()[0]
    ):
        in_batch = F.col("stretch") == batch_number
        blocked = (
            semi_join(
                cross_batch_claims.where(in_batch), "claim", held_claims, by="claim"
            )
            .select("id")
            .distinct()
        )
        eligible = without(requests.where(in_batch), "id", blocked)
        rejected = materialize(
            blocked.unionByName(
                _resolve_sequentially(repartition_for_fanout(eligible, "chain"))
            )
        )
        granted = without(cross_batch_claims.where(in_batch), "id", rejected)
        held_claims = materialize(
            held_claims.unionByName(granted)
            .where(F.col("last") > batch_number)
            .hint("rebalance")
        )
        yield rejected


def _resolve_sequentially(requests: DataFrame) -> DataFrame:
    """Process requests in order and return the rejected ids. No ``chain`` may span partitions."""

    def find_rejected_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_chain, held_claims = None, set()
        for batch in batches:
            rejected_mask = []
            for chain, claims in zip(batch["chain"], batch["claims"], strict=True):
                if chain != current_chain:
                    current_chain, held_claims = chain, set()
                rejected_mask.append(not held_claims.isdisjoint(claims))
                if not rejected_mask[-1]:
                    held_claims.update(claims)
            yield batch.loc[rejected_mask, ["id"]]

    sorted_requests = requests.sortWithinPartitions("chain", "id")
    return sorted_requests.mapInPandas(find_rejected_ids, requests.select("id").schema)

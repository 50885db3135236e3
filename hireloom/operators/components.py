"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration shrinks the graph by an expected constant factor, so even a long path converges quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import named, sort_key
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import lookup
from hireloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in the edge columns ``one`` and ``other`` with its ``component``.

    The label is the id of an arbitrary member of the component.
    """
    contractions = _contract_until_converged(edges)
    if not contractions:
        return select_columns(edges, id="one", component="other").limit(0)
    return _resolve_root_leaders(contractions)


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the ``component`` of each ``id``, given new edges between component labels.

    Only the graph of components is contracted, so existing components are not recomputed.
    """
    contractions = _contract_until_converged(edges)
    if not contractions:
        return labels
    return _resolve_root_leaders(
        [select_columns(labels, "id", leader="component"), *contractions]
    )


def _contract_until_converged(edges: DataFrame) -> list[DataFrame]:
    """Return, per iteration, the ``leader`` of each ``id`` that still had an edge."""
    edges = materialize(edges.select("one", "other"))
    contractions = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        edges = materialize(_contract_edges(edges, leaders))
        contractions.append(leaders)
    return contractions


def _resolve_root_leaders(contractions: list[DataFrame]) -> DataFrame:
    """Label each ``id`` of the first iteration with its root leader as ``component``."""
    *earlier, last = contractions
    labels = select_columns(last, "id", component="leader")
    for leaders in reversed(earlier):
        joined = lookup(leaders, "leader", labels, "component")
        labels = select_columns(
            joined, "id", component=F.coalesce("component", "leader")
        )
    return materialize(labels) if earlier else labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose as each node's leader the lowest-hash node within one hop of its lowest-hash neighbour.

    Looking two hops ahead collapses a star graph in one iteration, regardless of its hub's hash.
    """
    src_key, dst_key = (
        sort_key(F.xxhash64(F.lit(seed), endpoint), endpoint)
        for endpoint in ("one", "other")
    )
    both_directions = (
        F.struct(*named(own=a, neighbour=b))
        for a, b in ((src_key, dst_key), (dst_key, src_key))
    )
    adjacency = edges.select(F.inline(F.array(*both_directions)))
    nodes = select_columns(
        adjacency.groupBy("own").agg(F.min("neighbour").alias("low")),
        id="own.part_1",
        via="low.part_1",
        lowest=F.least("own", "low")["part_1"],
    )
    return lookup(nodes.drop("lowest"), "via", nodes, leader="lowest").drop("via")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    leader_edges = (
        edges.transform(lookup, "one", leaders, first="leader")
        .transform(lookup, "other", leaders, second="leader")
        .filter(F.col("first") != F.col("second"))
    )
    canonical_edges = select_columns(
        leader_edges,
        one=F.least("first", "second"),
        other=F.greatest("first", "second"),
    )
    return canonical_edges.distinct()

"""Resolve parent pointers to their root using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.frames import select_columns
from hireloom.operators.joins import lookup
from hireloom.sources.scratch import materialize

_JUMPS_PER_PASS = 4


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent_id`` from every ``id`` to its root, in O(log depth) iterations.

    Returns ``id``, ``outcome``, ``root_id`` and ``depth``. The outcome is ``root`` (no parent),
    ``alias`` (the path ends at a root), ``broken`` (it reaches an unknown id) or ``cycle`` (it
    never terminates). ``root_id`` and ``depth`` are null for the last two.
    """
    paths = nodes.selectExpr(
        "id",
        "coalesce(parent_id, id) AS reached",
        "CAST(parent_id IS NOT NULL AS BIGINT) AS depth",
        "CASE WHEN parent_id IS NULL THEN 'root' END AS ending",
    )
    # Every path of fewer than `hop_limit` hops is resolved. If none has the maximum such length, no
    # longer path terminates, so every unresolved path leads into a cycle.
    hop_limit, max_resolved_depth = 1, 0
    while max_resolved_depth >= hop_limit - 1:
        jump_table = paths
        for _ in range(_JUMPS_PER_PASS):
            paths = _extend_paths(paths, jump_table)
        paths = materialize(paths)
        hop_limit *= _JUMPS_PER_PASS + 1
        max_resolved_depth = (
            paths.filter("ending IS NOT NULL").agg(F.max("depth")).first()[0] or 0
        )

    has_root = F.col("ending") == "root"
    return select_columns(
        paths,
        "id",
        outcome=F.when(has_root & (F.col("depth") > 0), "alias").otherwise(
            F.coalesce("ending", F.lit("cycle"))
        ),
        root_id=F.when(has_root, F.col("reached")),
        depth=F.when(has_root, F.col("depth")).cast("int"),
    )


def _extend_paths(paths: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Extend each path by the known path of the node it has reached."""
    next_segment = F.struct("reached", "depth", "ending")
    return lookup(paths, "reached", jump_table, onward=next_segment).selectExpr(
        "id",
        "coalesce(onward.reached, reached) AS reached",
        "depth + coalesce(onward.depth, 0) AS depth",
        "CASE WHEN onward IS NULL THEN 'broken' ELSE onward.ending END AS ending",
    )

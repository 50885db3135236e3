"""Prefix trie over conversations, used to estimate the savings from a prefix cache.

Identical conversations are first deduplicated into one weighted sequence with a list of their IDs.
A sequence that is not a proper prefix of another is a leaf. Nodes are then built by aggregating
over the prefixes of the weighted sequences, so the number of passes is independent of trie depth.

Texts are read once and never shuffled. Each prefix is keyed by a 128-bit sum over the SHA-256 of
each turn and its depth, so even a single conversation can be split across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName, named, coalesce_zero, sort_key
from hireloom.llm.arrays import each_value
from hireloom.llm.corpus import sanitize_text
from hireloom.llm.runtime import eager_shuffle_cleanup, ship_package
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import balanced_join, lookup, disable_broadcast, without
from hireloom.operators.running import (
    RunningAggregate,
    with_position,
    with_running_aggregates,
)
from hireloom.sources.scratch import materialize, materialized

# IDs in the same end list differ only in this many low bits, which bounds the list's length.
END_LIST_BITS = 16

_HASH_LANE_COLUMNS = [f"lane_{lane_index}" for lane_index in range(4)]
_DIGEST_BATCH_SIZE = 10_000


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, plus ``ends``, which lists the conversations that end at each node.

    Each row of ``nodes`` has the key ``node`` and its ``depth``; the ``role``, ``digest`` and
    ``tokens`` of its last turn; ``conv_id``, the minimum ID of the ``n_convs`` conversations that
    pass through it, and the parent's minimum as ``parent_conv_id``; ``n_children``; and, for its
    subtree (including itself), ``n_leaves`` and the ``saved_tokens`` that need no reprocessing.

    Each row of ``ends`` is an end list: a ``node`` and its sorted ``conv_ids``. A node may have
    several end lists, with IDs increasing by ``part``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: ColumnOrName | None = None,
) -> PrefixTrie:
    """Build the trie from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_ids`` optionally lists conversations; those with no turns end at the root. ``tokens`` is
    the cost of a turn and defaults to the number of code points in its untruncated text.

    Every row counts as a turn, including duplicates. Turns are ordered by ``turn`` (nulls first),
    with ties broken by role and digest. A null role or text is treated as empty, and rows with a
    null ``conv_id`` are dropped. Other columns are not read. If there are no conversations, the
    trie is empty and has no root.
    """
    with eager_shuffle_cleanup(turns.sparkSession):
        steps = _build_path_steps(
            turns, conv_ids, F.length(sanitize_text()) if tokens is None else tokens
        )
        ends = materialize(
            steps.filter("is_last")
            .groupBy("node", F.shiftright("conv_id", END_LIST_BITS).alias("part"))
            .agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
        )
        return PrefixTrie(_build_nodes(steps, _aggregate_sequences(ends, steps)), ends)


def with_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add each node's last-turn ``text`` (null for the root), giving the deduplicated corpus."""
    texts = select_columns(
        turns, "conv_id", digest=_turn_digest(), text=sanitize_text()
    )
    unique_texts = texts.dropDuplicates(["conv_id", "digest"])
    return balanced_join(nodes, disable_broadcast(unique_texts), ["conv_id", "digest"])


def with_end_checksums(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined IDs ending there.

    The checksum is order-dependent, so each node's end lists are hashed sequentially.
    """
    ship_package(trie.ends.sparkSession)

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        end_lists = (
            row
            for batch in batches
            for row in zip(*map(each_value, batch), strict=True)
        )
        for node, parts in groupby(end_lists, itemgetter(0)):
            checksum = sha256(next(parts)[1].encode())
            for _, ids in parts:
                checksum.update(f",{ids}".encode())
            yield {"node": node, "ends_sha256": checksum.hexdigest()}

    def iter_checksum_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = compute_checksums(batches)
        while chunk := list(islice(rows, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk)

    sorted_ends = trie.ends.repartition("node").sortWithinPartitions("node", "part")
    serialized = select_columns(
        sorted_ends,
        "node",
        ids=F.array_join(F.col("conv_ids").cast("array<string>"), ","),
    )
    checksums = serialized.mapInArrow(
        iter_checksum_batches, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(checksums, "node", "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )


def _turn_digest() -> Column:
    role = sanitize_text("role")
    return F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, sanitize_text()), 256)
    )


@materialized
def _build_path_steps(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: ColumnOrName
) -> DataFrame:
    """Build each conversation's path from the root: one ``node`` and ``parent`` per ``depth``."""
    conv_id = F.col("conv_id").cast("long")
    turn_metadata = materialize(
        select_columns(
            turns.filter(conv_id.isNotNull()),
            "turn",
            conv_id=conv_id,
            role=sanitize_text("role"),
            digest=_turn_digest(),
            tokens=coalesce_zero(tokens).cast("long"),
            serial=F.monotonically_increasing_id(),
        )
    )
    all_conv_ids = turn_metadata.select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(conv_ids.select(conv_id).dropna())
    roots = all_conv_ids.distinct().withColumn("tokens", F.lit(0))
    order = sort_key(F.isnotnull("digest"), "turn", "role", "digest", "serial")
    with_roots = turn_metadata.unionByName(roots, allowMissingColumns=True)
    numbered = with_position(with_roots, ["conv_id"], order, sized_by=turn_metadata)

    # Each lane uses a 32-bit hash per turn, so two billion turns can be summed without overflow.
    lane_hashes = {
        lane: F.shiftright(F.xxhash64(F.lit(lane), "position", "digest"), 32)
        for lane in _HASH_LANE_COLUMNS
    }
    lane_aggs = {
        f"{lane}_before": RunningAggregate("sum", lane, "before")
        for lane in _HASH_LANE_COLUMNS
    }
    with_sums = with_running_aggregates(
        numbered.withColumns(lane_hashes),
        ["conv_id"],
        "position",
        lane_aggs,
        turn_metadata,
    )
    parent_sums = [coalesce_zero(name) for name in lane_aggs]
    return select_columns(
        with_sums,
        "conv_id",
        "role",
        "digest",
        "tokens",
        depth=F.col("position") - 1,
        is_last=F.col("position") == F.col("group_rows"),
        node=_node_key(
            [
                total + F.col(lane)
                for total, lane in zip(parent_sums, _HASH_LANE_COLUMNS, strict=True)
            ]
        ),
        parent=F.when(F.col("position") > 1, _node_key(parent_sums)),
    )


def _node_key(lanes: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *lanes)))


def _aggregate_sequences(ends: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the minimum ``conv_id``, ``weight`` and ``is_leaf`` of each distinct conversation."""
    sequences = ends.groupBy("node").agg(
        *named(
            conv_id=F.min(F.get("conv_ids", 0)), weight=F.sum(F.array_size("conv_ids"))
        )
    )
    leaves = without(sequences, "node", steps.select("parent").distinct(), by="parent")
    return lookup(sequences, "node", leaves, by="node", is_leaf=F.lit(True)).drop(
        "node"
    )


@materialized
def _build_nodes(steps: DataFrame, sequences: DataFrame) -> DataFrame:
    prefixes = balanced_join(steps, sequences, "conv_id", "inner")
    nodes = materialize(
        prefixes.groupBy("node", "parent", "depth", "role", "digest").agg(
            *named(
                tokens=F.max("tokens"),
                conv_id=F.min("conv_id"),
                n_convs=F.sum("weight"),
                n_leaves=F.count("is_leaf"),
            )
        )
    )
    children = select_columns(nodes, node="parent", n_children=F.lit(1))
    total_columns = ("n_children", "saved_tokens")
    node_totals = (
        _compute_token_savings(steps, nodes)
        .unionByName(children, allowMissingColumns=True)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in total_columns))
    )
    with_totals = nodes.join(node_totals, "node", "left").fillna(0, total_columns)
    return lookup(
        with_totals, "parent", nodes, by="node", parent_conv_id="conv_id"
    ).drop("parent")


def _compute_token_savings(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return partial ``saved_tokens`` values that sum, per ``node``, to its subtree's savings.

    Each node's own savings are attributed to its minimum ``conv_id`` and propagated to the root
    along that conversation's path.
    """
    saving = (F.col("n_convs") - 1) * F.col("tokens")
    node_savings = select_columns(nodes, "conv_id", "depth", saving=saving).filter(
        "saving > 0"
    )
    paths = balanced_join(
        steps, node_savings.select("conv_id").distinct(), "conv_id", "left_semi"
    )
    paths = paths.select("conv_id", "depth", "node").join(
        node_savings, ["conv_id", "depth"], "left"
    )
    descendant_aggs = {"deeper": RunningAggregate("sum", "saving", "after")}
    propagated = with_running_aggregates(
        paths, ["conv_id"], "depth", descendant_aggs, sized_by=steps
    )
    return select_columns(
        propagated,
        "node",
        saved_tokens=coalesce_zero("saving") + coalesce_zero("deeper"),
    )

"""Tests for the prefix trie against a sequentially built reference. Chat turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from hireloom.llm.jobs import find_shared_conversation_prefixes, build_trie_report
from hireloom.llm.prefix_trie import END_LIST_BITS, build_trie, with_texts
from tests.llm.corpora import CLASHING_COLUMNS, checksum
from tests.support import assert_rows, records, settings, lower_size_limits, stored

SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, rows):
    extra_columns = (
        *CLASHING_COLUMNS,
        "node",
        "parent",
        "depth",
        "tokens",
        "position",
        "serial",
        "_order",
    )
    turns = spark.createDataFrame(rows, SCHEMA)
    return turns.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def flatten_conversations(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def reference_report(conversations):
    """Yield the expected report rows from a mapping of each prefix to its conversation IDs."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, savings = {}, {}
    for path in sorted(ids_by_prefix, key=len, reverse=True):
        child_paths, ids = [(*path, turn) for turn in children[path]], ids_by_prefix[
            path
        ]
        leaf_counts[path] = sum(map(leaf_counts.get, child_paths)) or 1
        node_savings = (len(ids) - 1) * len(path[-1][1]) if path else 0
        savings[path] = node_savings + sum(map(savings.get, child_paths))
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(path)
        )
        parent = ids_by_prefix[path[:-1]][0] if path else None
        counts = len(ids), len(child_paths), leaf_counts[path], savings[path]
        yield ids[0], len(path), parent, *counts, checksum(terminal_ids.encode())


def random_conversations(seed):
    rng = Random(seed)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "é🙂"), ("us", "erhi"), ("", "")]
    ids = [*range(-20, 150), *(rng.randint(-(2**63), 2**63 - 1) for _ in range(60))]
    return {
        conv_id: rng.choices(turns, [9, 4, 2, 1, 1], k=rng.randint(0, 7))
        for conv_id in ids
    }


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello")
    yes = ("bot", "yes")
    no = ("bot", "no")
    conversations = {10: [hello, yes], 9: [hello, yes], 3: [hello, no], 7: [hello]}
    turns = make_turns_df(spark, flatten_conversations(conversations))
    trie = build_trie(turns)
    assert_rows(
        build_trie_report(trie),
        (3, 0, None, 4, 1, 2, 18, checksum(b"")),
        (3, 1, 3, 4, 2, 2, 18, checksum(b"7")),
        (3, 2, 3, 1, 0, 1, 0, checksum(b"3")),
        (9, 2, 3, 2, 0, 1, 3, checksum(b"9,10")),
    )
    node_texts = with_texts(trie.nodes, turns).select(
        "conv_id", "depth", "role", "text"
    )
    assert_rows(
        node_texts, (3, 0, None, None), (3, 1, *hello), (3, 2, *no), (9, 2, *yes)
    )


@pytest.mark.parametrize("task_rows", [20, 20_000])
def test_random_conversations_match_reference_within_and_across_tasks(spark, task_rows):
    conversations = random_conversations(task_rows)
    long_conv = [("user", str(i % 7)) for i in range(300)]
    conversations |= {
        1000: long_conv,
        1001: long_conv,
        999: long_conv[:250],
        1002: [*long_conv[:100], *long_conv[101:]],
    }
    rows = flatten_conversations(conversations)
    Random(1).shuffle(rows)
    conv_ids = spark.createDataFrame(
        [(conv_id,) for conv_id in (*conversations, 5, None)], "conv_id long"
    )
    with lower_size_limits(spark, task_rows):
        report = build_trie_report(build_trie(make_turns_df(spark, rows), conv_ids))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows(report, *reference_report(conversations))


def test_handles_nulls_ties_duplicates_and_very_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        *[
            (1, 5, "bot", long_text + "a"),
            (1, None, None, None),
            (None, 0, "user", "nobody's"),
        ],
        *[(2, -1, "", ""), (2, 0, "bot", long_text + "b")],
        *[(3, 0, "b", "x"), (3, 0, "a", "y"), (4, 0, "a", "y"), (4, 1, "b", "x")],
        *[(5, 0, "a", "y"), (5, 0, "a", "y")],
    ]
    conversations = {
        1: [("", ""), ("bot", long_text + "a")],
        2: [("", ""), ("bot", long_text + "b")],
        **dict.fromkeys((3, 4), [("a", "y"), ("b", "x")]),
        5: [("a", "y")] * 2,
    }
    report = build_trie_report(build_trie(make_turns_df(spark, rows)))
    assert_rows(report, *reference_report(conversations))
    assert {dtype for _, dtype in report.drop("ends_sha256").dtypes} == {"bigint"}


def test_duplicate_conversations_share_one_path_with_bounded_end_lists(spark):
    size = 150_000
    turns = spark.range(size).selectExpr(
        "id AS conv_id", "0 AS turn", "'' AS role", "'hi' AS text"
    )
    trie = build_trie(turns.withColumn("cost", F.lit(7)), tokens="cost")
    assert (
        trie.ends.agg(F.max(F.array_size("conv_ids"))).first()[0] == 1 << END_LIST_BITS
    )
    all_ids_checksum = checksum(",".join(map(str, range(size))).encode())
    assert_rows(
        build_trie_report(trie),
        (0, 0, None, size, 1, 1, 7 * (size - 1), checksum(b"")),
        (0, 1, 0, size, 0, 1, 7 * (size - 1), all_ids_checksum),
    )


def test_empty_input_returns_empty_report(spark):
    assert records(build_trie_report(build_trie(make_turns_df(spark, [])))) == []


def test_job_matches_reference_on_sample(spark, sample):
    conversations = defaultdict(list)
    for row in sorted(stored(sample, "conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_rows(
        find_shared_conversation_prefixes(spark, sample),
        *reference_report(conversations),
    )

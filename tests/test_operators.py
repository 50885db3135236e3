"""Test distributed operators against brute-force results, above and below the task size limit."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from hireloom.operators import admission, ranking
from hireloom.operators.admission import find_rejected_requests
from hireloom.operators.components import connected_components, merge_components
from hireloom.operators.hierarchy import find_roots
from hireloom.operators.intervals import (
    merge_overlapping_intervals,
    find_overlapping_pairs,
)
from hireloom.operators.joins import fan_out
from hireloom.operators.ranking import find_top_matches
from hireloom.operators.running import RunningAggregate, with_running_aggregates
from hireloom.sources.scratch import materialize
from tests.support import (
    assert_rows,
    collect_by_key,
    records,
    lower_size_limits,
    sorted_values,
)


@pytest.fixture(params=[25, 100_000], ids=["split", "whole"])
def task_limit(spark, request):
    with lower_size_limits(spark, request.param):
        yield


def test_running_aggregates_span_partitions_of_a_skewed_key(spark, task_limit):
    rng = Random(1)
    keys = ["hot"] * 8 + ["warm"] * 3 + [None, "cold"]
    rows = [(rng.choice(keys), n, rng.choice([None, *range(9)])) for n in range(300)]
    aggregates = {
        "total_before": RunningAggregate("sum", "value", "before"),
        "least_after": RunningAggregate("min", "value", "after"),
        "highest": RunningAggregate("max", "value", "all"),
    }
    df = spark.createDataFrame(rows, "key string, turn int, value int")
    actual = collect_by_key(
        with_running_aggregates(df, ["key"], "turn", aggregates), "turn", *aggregates
    )

    for key, position, _ in rows:
        group = [
            (n, value)
            for row_key, n, value in rows
            if row_key == key and value is not None
        ]
        preceding = [value for n, value in group if n < position]
        assert actual[position] == (
            sum(preceding) if preceding else None,
            min((value for n, value in group if n > position), default=None),
            max(value for _, value in group),
        )


def test_connected_components_handles_chains_stars_and_cycles(spark, task_limit):
    chain = Random(2).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((1000, n) for n in range(1001, 1060)),
        (2000, 2001),
        (2001, 2000),
    ]
    edges += [(3000, 3000)]
    labels = connected_components(spark.createDataFrame(edges, "one long, other long"))

    members = defaultdict(set)
    for node, component in collect_by_key(labels, "id", "component").items():
        members[component].add(node)
    expected = [set(chain), set(range(1000, 1060)), {2000, 2001}, {3000}]
    assert sorted(members.values(), key=min) == expected


def test_new_edges_merge_only_the_components_they_connect(spark):
    before = {1: 1, 2: 1, 3: 4, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}
    labels = spark.createDataFrame(before.items(), "id long, component long")
    edges = spark.createDataFrame([(1, 4), (5, 4), (8, 8)], "one long, other long")

    after = collect_by_key(merge_components(labels, edges), "id", "component")
    assert after[1] in (1, 4, 5)
    assert after == before | dict.fromkeys(range(1, 6), after[1])
    assert (
        collect_by_key(merge_components(labels, edges.limit(0)), "id", "component")
        == before
    )


def test_admission_matches_sequential_processing(spark, task_limit):
    rng = Random(3)
    chained_claims = [[f"link{n}", f"link{n + 1}"] for n in range(70)]
    hot_key_claims = [["hot", f"own{rng.randrange(30)}"] for _ in range(100)]
    random_claims = [
        [f"own{rng.randrange(30)}", f"other{rng.randrange(30)}"] for _ in range(130)
    ]
    requests = list(
        enumerate(chained_claims + rng.sample(hot_key_claims + random_claims, 230))
    )

    claimed_keys, rejected_ids = set(), []
    for request_id, claims in requests:
        if claimed_keys.isdisjoint(claims):
            claimed_keys.update(claims)
        else:
            rejected_ids.append(request_id)
    df = spark.createDataFrame(requests, "id long, claims array<string>")
    assert sorted_values(find_rejected_requests(df), "id") == rejected_ids


@pytest.mark.parametrize("depth", [4, 5, 130])
def test_find_roots_handles_deep_broken_and_cyclic_chains(spark, depth):
    rooted = [(f"r{n}", f"r{n - 1}" if n else None) for n in range(depth + 1)]
    broken = [(f"b{n}", f"b{n - 1}") for n in range(depth + 22)]
    cyclic = [("self", "self"), ("x", "y"), ("y", "x"), ("tail", "x")]
    nodes = spark.createDataFrame(
        rooted + broken + cyclic, "id string, parent_id string"
    )

    assert collect_by_key(find_roots(nodes), "id", "outcome", "root_id", "depth") == {
        **{f"r{n}": ("alias" if n else "root", "r0", n) for n in range(depth + 1)},
        **{node: ("broken", None, None) for node, _ in broken},
        **{node: ("cycle", None, None) for node, _ in cyclic},
    }


def test_finds_overlapping_pairs_in_dense_buckets(spark, task_limit):
    rng = Random(4)
    rows = [(n, rng.choice("ab"), rng.randrange(-25, 25), 10) for n in range(150)]
    intervals = spark.createDataFrame(
        rows, "id int, key string, start long, length long"
    )

    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    expected = [
        (first[0], second[0])
        for first, second in combinations(sorted_rows, 2)
        if first[1] == second[1] and second[2] - first[2] < 10
    ]
    pairs = records(find_overlapping_pairs(intervals))
    assert sorted(
        (pair["first"]["id"], pair["second"]["id"]) for pair in pairs
    ) == sorted(expected)


def test_adjacent_intervals_are_not_merged(spark):
    rows = [(n, "room", start, 10) for n, start in enumerate([0, 9, 18, 28, 28, 50])]
    merged = merge_overlapping_intervals(
        spark.createDataFrame(rows, "id int, key string, start long, length long")
    )
    expected = {0: (0, 28, 3), 3: (28, 38, 2), 5: (50, 60, 1)}
    assert collect_by_key(merged, "first_id", "start", "end", "intervals") == expected


def test_intervals_merge_across_partitions_of_a_skewed_key(spark, task_limit):
    rng = Random(6)
    starts = sorted(rng.randrange(-900, 900) for _ in range(500))
    rows = [
        (n, "quiet" if n % 50 == 0 else "busy", start, 10)
        for n, start in enumerate(starts)
    ]
    expected, current_group = {}, {}
    for interval_id, key, start, length in rows:
        if key not in current_group or start >= expected[current_group[key]][1]:
            current_group[key] = interval_id
        group_start, _, count = expected.get(current_group[key], (start, None, 0))
        expected[current_group[key]] = group_start, start + length, count + 1

    merged = merge_overlapping_intervals(
        spark.createDataFrame(rows, "id int, key string, start long, length long")
    )
    assert collect_by_key(merged, "first_id", "start", "end", "intervals") == expected


def test_fan_out_handles_any_number_of_recipients(spark, task_limit):
    rows = [("open", None), ("listed", [7, 9]), ("closed", [])]
    items = spark.createDataFrame(rows, "item string, only_to array<long>")
    pairs = fan_out(items, "only_to", spark.range(40), "member")
    recipients = pairs.groupBy("item").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    assert collect_by_key(recipients, "item", "members") == {
        "open": list(range(40)),
        "listed": [7, 9],
    }


def test_top_matches_equal_brute_force_scoring(spark):
    rng = Random(5)

    def sample_terms() -> set[str]:
        return set(rng.choices("abcdefgh", weights=[20, 9, 5, 3, 2, 1, 1, 1], k=5))

    query_terms = {query: sample_terms() for query in range(80)} | {
        80: {"nobody has this"}
    }
    item_weights = {
        n: {term: rng.randint(1, 4) for term in sorted(sample_terms())}
        for n in range(200)
    }
    query_rows = [(query, term) for query in query_terms for term in query_terms[query]]
    matches = find_top_matches(
        spark.createDataFrame(query_rows, "query int, term string"),
        spark.createDataFrame(
            [
                (item, *entry)
                for item in item_weights
                for entry in item_weights[item].items()
            ],
            "item int, term string, points int",
        ),
        count=3,
    )

    expected = []
    for query, terms in query_terms.items():
        scores = [
            (-sum(weights.get(t, 0) for t in terms), item)
            for item, weights in item_weights.items()
        ]
        top_items = enumerate(sorted(scores)[:3], start=1)
        expected += [
            (query, rank, item, -neg_score)
            for rank, (neg_score, item) in top_items
            if neg_score
        ]
    actual = records(matches.select("query", "rank", "item", "points"))
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_many_shared_terms_do_not_cause_combinatorial_explosion(spark):
    def make_term_rows(id_column: str):
        return spark.range(20).selectExpr(
            f"id AS {id_column}", "explode(sequence(1, 40)) AS term"
        )

    item_terms = make_term_rows("item").withColumn("points", F.col("item") + 1)
    matches = find_top_matches(make_term_rows("query"), item_terms, count=1)
    assert collect_by_key(matches, "query", "item", "points") == dict.fromkeys(
        range(20), (19, 800)
    )


def test_distinct_queries_with_many_shared_terms_materialize_few_rows(
    spark, monkeypatch
):
    rng = Random(6)
    shared_terms = [f"shared{n}" for n in range(20)]
    query_terms = {query: [*shared_terms, f"own{query}"] for query in range(30)}
    item_weights = {
        item: {term: rng.randint(1, 100) for term in [*shared_terms, f"own{item % 60}"]}
        for item in range(1000)
    }
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    query_rows = [(query, term) for query in query_terms for term in query_terms[query]]
    item_rows = [
        (item, *entry) for item in item_weights for entry in item_weights[item].items()
    ]
    matches = find_top_matches(
        spark.createDataFrame(query_rows, "query int, term string"),
        spark.createDataFrame(item_rows, "item int, term string, points int"),
        count=25,
    )
    expected = []
    for query, terms in query_terms.items():
        scores = sorted(
            (-sum(weights.get(t, 0) for t in terms), item)
            for item, weights in item_weights.items()
        )
        expected += [
            (query, rank, item) for rank, (_, item) in enumerate(scores[:25], start=1)
        ]
    assert_rows(matches.select("query", "rank", "item"), *expected)
    assert len(materialized) <= 5
    assert sum(table.count() for table in materialized) < 1.3 * len(item_rows)


def test_long_conflict_chain_computes_connected_components_once(spark, monkeypatch):
    calls = []

    def connected_components_spy(edges):
        calls.append(edges)
        return connected_components(edges)

    monkeypatch.setattr(admission, "connected_components", connected_components_spy)
    chain = spark.range(100).selectExpr(
        "id", "array(string(id), string(id + 1)) AS claims"
    )
    with lower_size_limits(spark, 25):
        assert sorted_values(find_rejected_requests(chain), "id") == list(
            range(1, 100, 2)
        )
    assert len(calls) == 1

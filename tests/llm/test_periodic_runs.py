"""Tests for periodic runs and longest common extensions against brute-force search."""

from itertools import combinations, groupby, product
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm.jobs import find_periodic_runs, build_run_report
from hireloom.llm.periodic_runs import (
    MIN_WORDS,
    collapse_runs,
    find_runs,
    find_runs_in_texts,
)
from hireloom.llm.suffix_tree import RangeMinimumQuery, SuffixTree
from tests.llm.corpora import EDGE_CASE_ROWS, checksum, documents, random_text
from tests.support import assert_rows, assert_same_rows, collect_by_key, records, stored


def runs_by_trial(words, min_words=MIN_WORDS):
    """Find all maximal periodic runs by brute force, each with its smallest period."""
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.flatnonzero(symbols[period:] == symbols[:-period]).tolist()
        for _, group in groupby(enumerate(matches), lambda entry: entry[1] - entry[0]):
            positions = [position for _, position in group]
            if len(positions) + period >= max(min_words, 2 * period):
                period_by_span.setdefault(
                    (positions[0], len(positions) + period), period
                )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def brute_force_report(doc_id, words):
    runs = runs_by_trial(words)
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    start, length, period = max(runs, key=lambda run: run[1], default=(None,) * 3)
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": length and 1000 * length // period,
        "runs_sha256": checksum(b"".join(b"%d,%d,%d\n" % run for run in runs)),
        "collapsed_sha256": checksum(
            b" ".join(w for n, w in enumerate(words) if n not in dropped)
        ),
    }


def brute_force_reports(rows):
    return [
        brute_force_report(doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]


def fibonacci_words(min_length):
    previous, current = "a", "ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return list(current)


@pytest.mark.parametrize("size", [1, 2, 31, 32, 33, 64, 65, 97, 300])
def test_range_minimum_query_matches_brute_force(size):
    values = np.random.default_rng(size).integers(0, 10_000, size)
    ranges = list(combinations(range(size + 1), 2))
    actual = RangeMinimumQuery(values).lowest(*np.array(ranges).T)
    assert actual.tolist() == [values[start:end].min() for start, end in ranges]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=3, max_size=90))
def test_suffix_order_and_common_extensions_match_brute_force(symbols):
    symbols = [*symbols, len(symbols)]
    tree = SuffixTree(symbols)
    positions = range(len(symbols))
    assert tree.visits.argsort().tolist() == sorted(
        positions, key=lambda start: symbols[start:]
    )
    pairs = list(combinations(positions, 2))
    expected = [
        len(commonprefix([symbols[left:], symbols[right:]])) for left, right in pairs
    ]
    assert tree.common_extensions(*np.array(pairs).T).tolist() == expected


@pytest.mark.parametrize(("letters", "longest"), [("ab", 11), ("abc", 7)])
def test_runs_match_brute_force_for_all_short_texts(letters, longest):
    texts = [
        words for size in range(longest + 1) for words in product(letters, repeat=size)
    ]
    actual = find_runs_in_texts(
        [" ".join(words).encode() for words in texts], min_words=2
    )
    assert actual == [runs_by_trial(words, min_words=2) for words in texts]


def test_nested_and_overlapping_runs():
    rng = Random(1)
    texts = [fibonacci_words(1500), [str(n.bit_count() % 2) for n in range(1024)]]
    for _ in range(150):
        words = []
        while len(words) < 150:
            words += rng.choices("abcd", k=rng.randint(1, 3))
            words += words[-rng.randint(1, 30) :] * rng.randint(0, 3)
        texts.append(words)
    assert find_runs_in_texts([" ".join(words).encode() for words in texts]) == list(
        map(runs_by_trial, texts)
    )


def test_runs_do_not_cross_text_boundaries():
    assert find_runs_in_texts([b"a " * 11, b"a " * 11, b"", b"a " * 12]) == [
        [],
        [],
        [],
        [(0, 12, 1)],
    ]


def test_very_long_runs_take_linear_time():
    half = random_text(1, 100_000).encode()
    assert find_runs_in_texts([b"x " * 200_000]) == [[(0, 200_000, 1)]]
    assert find_runs_in_texts([b"start %b %b" % (half, half)]) == [
        [(1, 200_000, 100_000)]
    ]


def test_report_handles_edge_cases_and_ties(spark):
    tied_runs = " ".join(["x", *"ab" * 6, "y", *"c" * 12, *"def" * 4])
    mixed_whitespace = "\ta\x0ba\x0ca\ra\n\na  a " * 2 + "a\xa0a a\x1ca"
    rows = [
        *EDGE_CASE_ROWS,
        (1, tied_runs),
        (2, mixed_whitespace),
        (3, " ".join(fibonacci_words(200))),
        (None, tied_runs),
    ]
    report = build_run_report(find_runs(documents(spark, rows)))
    assert_same_rows(report, brute_force_reports(rows))
    assert {dtype for name, dtype in report.dtypes if "sha256" not in name} == {
        "bigint"
    }


def test_collapse_runs_preserves_whitespace_and_other_columns(spark):
    repetitive_text = " Title\n\nstop  it\tstop it stop it stop\nThe énd\n"
    docs = documents(
        spark,
        [(1, repetitive_text, "en", "web", 0), (2, None), (3, "no  loop", "en", "", 0)],
    )
    collapsed = collapse_runs(docs, min_words=4)
    assert collapsed.columns == docs.columns
    expected = {
        1: (" Title\n\nstop  it\nThe énd\n", 25),
        2: (None, None),
        3: ("no  loop", 0),
    }
    assert collect_by_key(collapsed, "doc_id", "text", "n_chars") == expected
    runs = find_runs(docs.filter("doc_id = 1"), min_words=4).selectExpr("inline(runs)")
    assert_rows(runs, (1, 7, 2))


def test_empty_input_returns_empty_report(spark):
    assert records(build_run_report(find_runs(documents(spark, [])))) == []


def test_job_matches_brute_force_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in stored(sample, "documents")]
    assert_same_rows(find_periodic_runs(spark, sample), brute_force_reports(rows))

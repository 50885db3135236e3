"""Test exact deduplication of normalized text against Python and SQL reference implementations."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hireloom.llm.exact_dedup import drop_duplicates, mark_duplicates
from hireloom.llm.jobs import exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import (
    assert_matches_sql_spec,
    assert_rows,
    assert_same_rows,
    collect_by_key,
)

ROWS = [
    (1, "Hello World"),
    (2, "hello world"),
    (3, "hello  world"),
    (4, "École"),
    (5, "école"),
    (6, "éCOLE"),
    *((doc_id, "one text holds most rows") for doc_id in range(100, 400)),
    *EDGE_CASE_ROWS,
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, members in groups.items():
        keep_id = max(
            (member for member in members if member is not None), default=None
        )
        for member in members:
            yield {
                "doc_id": member,
                "keep_id": keep_id,
                "group_size": len(members),
                "kept": member == keep_id,
                "digest": sha256(content).hexdigest(),
            }


@pytest.mark.parametrize("salts", [1, 2, 256])
def test_marks_each_row_with_max_id_of_its_duplicate_group(spark, salts):
    assert_same_rows(
        mark_duplicates(documents(spark, ROWS), salts=salts), list(expected(ROWS))
    )


def test_case_folding_is_ascii_only(spark):
    marked = mark_duplicates(documents(spark, ROWS[:6]))
    assert collect_by_key(marked, "doc_id", "keep_id") == {
        1: 2,
        2: 2,
        3: 3,
        4: 4,
        5: 6,
        6: 6,
    }


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    marked = mark_duplicates(
        documents(spark, ROWS), digest=lambda text: F.length(text) % 2
    )
    expected_rows = [{**row, "digest": None} for row in expected(ROWS)]
    assert_same_rows(
        marked.withColumn("digest", F.lit(None).cast("string")), expected_rows
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    dropped_ids = {1, 5, 9001, *range(100, 399)}
    expected_rows = {row for row in ROWS if row[0] not in dropped_ids} - {(None, None)}
    assert sorted(
        map(tuple, deduplicated.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected_rows, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(documents(spark, [])).isEmpty()
    assert drop_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_sql_spec(spark, sample):
    assert_matches_sql_spec(exact_duplicates(spark, sample), "exact_duplicates", sample)


def test_distinct_texts_with_same_id_are_deduplicated_independently(spark):
    docs = documents(
        spark, [(1, "one"), (1, "ONE"), (1, "two"), (1, "three"), (2, "three")]
    )
    deduplicated = drop_duplicates(docs).select("doc_id", "text")
    assert_rows(deduplicated, (1, "ONE"), (1, "two"), (2, "three"))

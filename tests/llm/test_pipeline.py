"""End-to-end tests for the corpus pipeline. The email address in the test data is fictitious."""

import pytest

from corpus_pipeline import STAGES, run
from hireloom.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    random_text,
)
from tests.support import collect_by_key, records

ROWS = [
    *((doc_id, random_text(doc_id, 120), "en", "web") for doc_id in range(1, 6)),
    (6, random_text(1, 120).upper(), "en"),
    (7, random_text(2, 120) + " and more", None),
    (8, f"{random_text(8, 20)} jo@example.com {random_text(9, 20)}", "en"),
    (9, "404", "en"),
]


def test_each_stage_drops_expected_rows_and_preserves_columns(spark):
    gibberish_row = (10, "xqzv bnmk wrtp " * 20, None)
    docs = documents(
        spark, [*ROWS, gibberish_row, *((*row, "odd") for row in EDGE_CASE_ROWS)]
    )
    columns, dropped_by_stage = docs.columns, {}
    for name, stage in STAGES:
        input_ids = {row["doc_id"] for row in records(docs.select("doc_id"))}
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        dropped_by_stage[name] = input_ids - {
            row["doc_id"] for row in records(docs.select("doc_id"))
        }
    assert dropped_by_stage == {
        "language_id": {9, 10, 9001, 9002, 9003, 9004},
        "exact_dedup": {1},
        "near_dedup": {7},
        "pii": set(),
        "packing": set(),
    }


@pytest.mark.parametrize("rows", [ROWS, []], ids=["some", "none"])
def test_pipeline_packs_cleaned_texts(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {
        doc_id: packed(
            reference_token_ids(text.replace("jo@example.com", "[EMAIL]"), 1)
        )
        for doc_id, text, *_ in rows
        if doc_id not in (1, 7, 9)
    }
    assert collect_by_key(run(spark, str(tmp_path)), "doc_id", "ids") == expected

"""The stages of the corpus pipeline, on planted documents. The credential is made up for the test."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_by_doc_id,
    replace_random_words,
    generate_text,
    collect_rows,
    table,
    with_conflicting_columns,
)
from tunelake.llm.queries import read_corpus_table
from tunelake.session import materialize

BENCHMARK_ITEM = generate_text(900, 25)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 80) for doc_id in range(30)} | {
    30: generate_text(30, 150_000)
}
DIRTY_TEXTS = {
    40: None,
    41: "12 34 ...",
    42: CLEAN_TEXTS[0],
    43: replace_random_words(CLEAN_TEXTS[1], 1, 1),
    44: f"{generate_text(44, 40)} {BENCHMARK_ITEM}. {generate_text(45, 40)}",
    46: f"{generate_text(46, 40)} password=hunter2hunter2",
}
ROWS = [
    (
        doc_id,
        text,
        "aa" if doc_id % 7 else None,
        ["a", "b", None][doc_id % 3],
        text and len(text),
    )
    for doc_id, text in (CLEAN_TEXTS | DIRTY_TEXTS).items()
]


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, folder_of
):
    corpus_dir = folder_of(documents=ROWS, benchmark=[(1, BENCHMARK_ITEM)])
    docs = with_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents"))
    changes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, output_df = collect_by_doc_id(docs), materialize(
            stage(spark, docs, corpus_dir)
        )
        assert output_df.dtypes == docs.dtypes
        after, docs = collect_by_doc_id(output_df), output_df
        changes.append(
            {
                doc_id: after.get(doc_id, {}).get("text")
                for doc_id in before
                if before[doc_id] != after.get(doc_id)
            }
        )
    assert changes == [
        {40: None, 41: None},
        {42: None, 43: None},
        {44: f"{generate_text(44, 40)} . {generate_text(45, 40)}"},
        {46: f"{generate_text(46, 40)} [assign]"},
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in after.values())
    mixed = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir))
    assert all(row["text"] == after[row["doc_id"]]["text"] for row in mixed)
    # The very long text makes its source so large that the other two sources hit the three-copy cap.
    copies = Counter(row["doc_id"] for row in mixed)
    assert all(copies[doc_id] == 3 for doc_id in after if doc_id % 3)
    assert max(copies[doc_id] for doc_id in range(0, 31, 3)) == 1


def test_pipeline_removes_exact_duplicates_and_access_keys(spark, data_dir):
    first_copy_texts = [
        row["text"]
        for row in collect_rows(corpus_pipeline.run(spark, data_dir))
        if row["copy"] == 1
    ]
    assert len(set(first_copy_texts)) == len(first_copy_texts) > 100 and not any(
        "AKIA" in text for text in first_copy_texts
    )


def test_pipeline_returns_no_rows_for_empty_corpus(spark, folder_of):
    assert collect_rows(corpus_pipeline.run(spark, folder_of())) == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_and_duplicate_rows(spark, folder_of, name, stage):
    rows = [
        ROWS[1],
        ROWS[1],
        (None, generate_text(2, 80), "aa", None, None),
        (5, None, None, None, None),
        (6, "", "", "", 0),
    ]
    output_rows = collect_rows(
        stage(
            spark,
            table(spark, "documents", rows),
            folder_of(benchmark=[(1, BENCHMARK_ITEM)]),
        )
    )
    expected = {
        "language_id": [1, 1, None],
        "near_duplicates": [1, 5, 6],
        "source_mix": [1],
    }
    assert Counter(row["doc_id"] for row in output_rows) == Counter(
        expected.get(name, [1, 1, None, 5, 6])
    )

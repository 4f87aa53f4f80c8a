"""Test how the operators handle empty tables, null and duplicate ids, and column name collisions."""

import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    collect_by_doc_id,
    generate_text,
    collect_rows,
    table,
    with_conflicting_columns,
)
from tunelake.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    mixing,
    pii,
    quality,
    queries,
    repeats,
    secret_scan,
)

# The credential and email address are synthetic test data.
TEXT = f"{generate_text(1, 60)} token=abcdefgh x@example.com all rights reserved"
BASE_ROWS = [
    (1, TEXT, "aa", "web", 1),
    (2, f"{TEXT} more", None, None, None),
    (3, None, None, "web", None),
]
EDGE_CASE_ROWS = [
    *BASE_ROWS,
    BASE_ROWS[0],
    (2, "", None, None, None),
    (None, generate_text(2, 60), "aa", "web", 1),
]


def make_labels(docs):
    return docs.select("doc_id", (col("doc_id") % 2).alias("label"))


ROW_WISE_OPERATORS = {
    "secrets": (secret_scan.find_secrets, {"spans"}),
    "personal data": (
        lambda docs: pii.find_personal_data(docs, pii.train_span_classifier(docs)),
        {"spans"},
    ),
    "languages": (
        lambda docs: language.identify_languages(docs, language.train_languages(docs)),
        {"lang_pred", "score", "bits_per_byte"},
    ),
    "quality": (
        lambda docs: quality.score_quality(
            docs, quality.train_quality(docs, make_labels(docs))
        ),
        {"score"},
    ),
    "leaks": (
        lambda docs: decontamination.find_leaks(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        {"n_words", "item_ids", "leaks"},
    ),
}
ID_KEYED_OPERATORS = [
    licenses.find_licenses,
    mixing.plan_cycled_mix,
    repeats.remove_repeats,
    jaccard.similar_documents,
]


@pytest.mark.parametrize("report", queries.REPORTS)
def test_reports_return_no_rows_for_empty_tables(spark, folder_of, report):
    assert collect_rows(report(spark, folder_of())) == []


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_preserve_rows_and_passthrough_columns(spark, name):
    (operator, added_columns), docs = ROW_WISE_OPERATORS[
        name
    ], with_conflicting_columns(table(spark, "documents", EDGE_CASE_ROWS))
    result = operator(docs)
    assert sorted(result.columns) == sorted({*docs.columns, *added_columns})
    rows = collect_rows(result)
    assert all(row.pop(column) != "extra" for row in rows for column in added_columns)
    assert sorted(rows, key=repr) == sorted(
        collect_rows(docs.drop(*added_columns)), key=repr
    )


@pytest.mark.parametrize("operator", ID_KEYED_OPERATORS)
def test_id_keyed_operators_deduplicate_ids_and_ignore_extra_columns(spark, operator):
    edge_case_docs = with_conflicting_columns(table(spark, "documents", EDGE_CASE_ROWS))
    assert collect_by_doc_id(operator(edge_case_docs)) == collect_by_doc_id(
        operator(table(spark, "documents", BASE_ROWS))
    )


@pytest.mark.parametrize("report", [queries.secret_report, queries.license_report])
def test_scan_plans_avoid_python_execution_and_cross_joins(
    spark, folder_of, report, capsys
):
    report(spark, folder_of(documents=BASE_ROWS)).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )

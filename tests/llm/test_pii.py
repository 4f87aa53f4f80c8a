"""Test PII detection against reference regexes, and the label model against ground truth. All PII is synthetic."""

import random
import re

import numpy as np

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    extract_span_values,
    span_digest,
    read_document_texts,
)
from tunelake.llm import queries
from tunelake.llm.pii import (
    SpanClassifier,
    estimate_reliabilities,
    redact_personal_data,
    train_span_classifier,
)
from tunelake.llm.pii_labelers import LABELERS


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
    ) % 10 == 0


STRICT_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_report_matches(spark, corpus_dir):
    """Check the report against the strict patterns and return the number of documents only the classifier flags."""
    report = collect_by_doc_id(queries.personal_data_report(spark, corpus_dir))
    texts = read_document_texts(corpus_dir)
    n_classifier_only = 0
    assert report.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in STRICT_FORMATS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        reported_spans = report[doc_id].pop("spans")
        assert report[doc_id] == span_digest(spans, list(STRICT_FORMATS)), text
        assert {f"{kind}:{start}:{end}" for kind, start, end in spans} <= set(
            reported_spans.split(",")
        )
        n_classifier_only += bool(reported_spans) and not spans
    return n_classifier_only


def test_report_does_not_flag_clean_corpus_documents(spark, data_dir):
    assert assert_report_matches(spark, data_dir) == 0


def test_report_matches_reference_on_edge_cases_and_random_fragments(spark, folder_of):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        "_",
        "-",
        " ",
        "+1",
        "4111 1111",
        "255.",
        "0007.",
        "256",
        "(555) ",
        "12",
        "😀",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    pii_edge_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "4111-1111-1111-1111",
        "é x@example.org " * 20_000,
    ]
    assert_report_matches(
        spark,
        folder_of(documents=enumerate([*EDGE_CASE_TEXTS, *pii_edge_cases, *texts])),
    )


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.65, 0.85])
    y_true = np.where(rng.random(50_000) < 0.3, 1, -1)
    votes = (
        y_true[:, None]
        * np.where(rng.random((50_000, 6)) < accuracies, 1, -1)
        * (rng.random((50_000, 6)) < 0.7)
    )
    vote_patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliabilities, priors, posteriors = estimate_reliabilities(
        np.zeros(len(vote_patterns), int), vote_patterns, counts
    )
    assert (
        np.abs(reliabilities - accuracies).max() < 0.02 and abs(priors[0] - 0.3) < 0.02
    )
    assert np.mean((posteriors[inverse] > 0.5) == (y_true > 0)) > np.mean(
        (votes.sum(axis=1) > 0) == (y_true > 0)
    )
    weights = SpanClassifier(
        np.hstack([np.zeros((len(vote_patterns), 3), int), vote_patterns]), counts
    ).weights[-len(LABELERS) :]
    assert list(np.argsort(weights)) == list(np.argsort(accuracies))


def test_classifier_detects_spans_missed_by_strict_patterns(spark):
    expected_spans = {
        "Dear Maria Garcia, thanks.": [("name", "Maria Garcia")],
        "Please call (212) 555-0147 today.": [("phone", "(212) 555-0147")],
        "The ssn is 123-45-6789.": [("national_id", "123-45-6789")],
        "Pay to account DE89 3704 0044 0532 0130 00 now.": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "Write to kim [at] example [dot] com.": [
            ("email", "kim [at] example [dot] com")
        ],
        "The patient lives at 12 Maple Street now.": [("address", "12 Maple Street")],
    }
    non_pii_texts = [
        "See the General Public License.",
        "Quote order 000-12-3456.",
        "Chapter 12 Green Fields",
        "Part 120 450 300",
    ]
    texts = [*expected_spans, *non_pii_texts]
    docs = make_documents(spark, texts * 20)
    redacted = collect_by_doc_id(
        redact_personal_data(docs, train_span_classifier(docs))
    )
    assert [
        extract_span_values(text, redacted[doc_id]["spans"])
        for doc_id, text in enumerate(texts)
    ] == [expected_spans.get(text, []) for text in texts]
    assert redacted[0]["text"] == "Dear [name], thanks."


def test_long_alphanumeric_runs_do_not_cause_regex_backtracking(spark):
    docs = make_documents(
        spark,
        [
            "a" * 500_000
            + " @ "
            + "7" * 500_000
            + " x@example.com "
            + "0" * 5000
            + "1.2.3.4"
        ],
    )
    spans = collect_by_doc_id(redact_personal_data(docs, train_span_classifier(docs)))[
        0
    ]["spans"]
    assert [span["kind"] for span in spans] == ["email", "ip"]

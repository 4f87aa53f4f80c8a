"""Secret scans against Python's own patterns and a direct entropy. Every credential here is made up for the test."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, length

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    extract_span_values,
    span_digest,
    read_document_texts,
)
from tunelake.llm import queries
from tunelake.llm.secret_scan import (
    CHARACTER_CLASSES,
    ENTROPY_WINDOW,
    find_secrets,
    peak_entropy,
    redact_secrets,
)

RANDOM_KEY = "q7Zp2LmX9vRt4KcB8wNy3HsD6fGj"
PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_known_format_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def assert_report_matches(spark, data_dir):
    report = collect_by_doc_id(queries.secret_report(spark, data_dir))
    texts = read_document_texts(data_dir)
    assert report.keys() == texts.keys()
    for doc_id, text in texts.items():
        reported_spans, expected_spans = report[doc_id].pop("spans").split(
            ","
        ), find_known_format_spans(text)
        assert report[doc_id] == span_digest(expected_spans, list(PATTERNS)), text
        assert {f"{kind}:{start}:{end}" for kind, start, end in expected_spans} <= set(
            reported_spans
        )


def test_report_matches_reference_on_corpus(spark, data_dir):
    assert_report_matches(spark, data_dir)


def test_report_matches_reference_on_edge_cases_and_random_fragments(spark, folder_of):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCD1234",
        "0a1b2c3d4e5f",
        "😀",
        " ",
        "é\n",
        "ſecret",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    long_text = "😀 token=abcdef " * 20_000
    assert_report_matches(
        spark,
        folder_of(
            documents=enumerate(
                [*EDGE_CASE_TEXTS, "token=token: abcdefgh", long_text, *texts]
            )
        ),
    )


@pytest.mark.parametrize(
    "letters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(spark, letters):
    def compute_entropy(window):
        return -sum(
            count / ENTROPY_WINDOW * math.log2(count / ENTROPY_WINDOW)
            for count in Counter(window).values()
        )

    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(letters.alphabet[: rng.randint(1, 66)], k=rng.randint(1, 70))
        )
        for _ in range(80)
    ]
    peaks = collect_by_doc_id(
        make_documents(spark, texts).select(
            "doc_id", peak_entropy(col("text"), letters.alphabet).alias("peak")
        )
    )
    for doc_id, text in enumerate(texts):
        expected = max(
            (
                compute_entropy(text[i : i + ENTROPY_WINDOW])
                for i in range(len(text) - ENTROPY_WINDOW + 1)
            ),
            default=0,
        )
        assert peaks[doc_id]["peak"] == pytest.approx(expected, abs=1e-9)


def test_detects_random_keys_in_each_character_class(spark):
    rng = random.Random(3)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + string.digits,
        string.ascii_letters + string.digits,
    ]
    texts = [
        f"key {''.join(rng.choices(alphabet, k=32))}." for alphabet in alphabets * 50
    ]
    spans_per_doc = [
        row["spans"]
        for row in collect_by_doc_id(
            find_secrets(make_documents(spark, texts))
        ).values()
    ]
    assert sum(
        [(span["start"], span["end"]) for span in spans] == [(4, 36)]
        for spans in spans_per_doc
    ) >= 0.95 * len(texts)


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded = "z" * 300 + RANDOM_KEY + "z" * 300
    spans = collect_by_doc_id(find_secrets(make_documents(spark, [padded])))[0]["spans"]
    assert extract_span_values(padded, spans) == [("entropy_base64", padded)]


def test_allow_list_suppresses_only_entropy_findings(spark):
    allowed_texts = [
        "3f2b8c1e-9d47-4a6b-b5e0-71c2d9a8f364",
        f"sha512-{RANDOM_KEY}9F3A7C1E5B8D2046FA3C97",
        "docs/release-2024/quick_brown_fox_jumps",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    assert not any(
        row["spans"]
        for row in collect_by_doc_id(
            find_secrets(make_documents(spark, allowed_texts))
        ).values()
    )
    assert all(
        row["spans"]
        for row in collect_by_doc_id(
            find_secrets(make_documents(spark, allowed_texts[1:]), allow_list=())
        ).values()
    )
    custom_findings = collect_by_doc_id(
        find_secrets(
            make_documents(spark, [RANDOM_KEY, f"token={RANDOM_KEY}"]),
            allow_list=["^q7Z"],
        )
    )
    assert [
        [span["kind"] for span in custom_findings[doc_id]["spans"]] for doc_id in (0, 1)
    ] == [[], ["assign"]]


def test_redaction_replaces_overlapping_spans_once(spark):
    texts = [
        f"😀 token = {'0a1b' * 8} und {RANDOM_KEY}",
        f"{RANDOM_KEY} é",
        *EDGE_CASE_TEXTS,
    ]
    redacted = collect_by_doc_id(
        redact_secrets(
            make_documents(spark, texts).withColumn("n_chars", length("text"))
        )
    )
    expected = [
        "😀 [assign] und [entropy_base64]",
        "[entropy_base64] é",
        *EDGE_CASE_TEXTS,
    ]
    assert [redacted[doc_id]["text"] for doc_id in range(len(texts))] == expected
    assert redacted[0]["n_chars"] == len(expected[0])

"""Test license detection against a brute-force phrase search, and fuzzy matching of edited notices."""

import random
import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_document_texts,
)
from tunelake.llm import licenses, queries
from tunelake.llm.license_templates import NOTICES, Template
from tunelake.llm.licenses import find_licenses

PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}
MIT = next(template for template in NOTICES if template.label == "mit")


def assert_report_matches(spark, corpus_dir):
    report = collect_by_doc_id(queries.license_report(spark, corpus_dir))
    texts = read_document_texts(corpus_dir)
    assert report.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        matches = [
            (pos, PHRASES[ngram])
            for pos in range(len(words))
            for ngram in PHRASES.keys() & ngrams_at(words, pos)
        ]
        labels = report[doc_id].pop("labels")
        score = report[doc_id].pop("score")
        assert report[doc_id] == {
            "n_words": len(words),
            "n_base": len(matches),
            "first_word": min(matches, default=[None])[0],
            "last_word": max(matches, default=[None])[0],
            "base_labels": ",".join(sorted({label for _, label in matches})),
        }
        assert (
            {label for _, label in matches} <= set(labels.split(","))
            and (score > 0) == bool(labels)
            and score <= 1
        )


def ngrams_at(words, pos):
    return {b" ".join(words[pos : pos + size]) for size in (2, 3)}


def test_report_matches_reference_on_corpus(spark, data_dir):
    assert_report_matches(spark, data_dir)


def test_report_matches_reference_on_edge_cases_and_random_fragments(spark, folder_of):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "General Public",
        "license",
        "all_rights",
        "RESERVED",
        "é",
        "😀",
        "lİcense",
    ]
    texts = [
        "".join(
            word + rng.choice([" ", "-", "\n", "", " "])
            for word in rng.choices(fragments, k=30)
        )
        for _ in range(300)
    ]
    long_text = "cc by " * 30_000 + generate_text(1, 100_000) + " all rights reserved"
    assert_report_matches(
        spark,
        folder_of(documents=enumerate([*EDGE_CASE_TEXTS, "cc by", long_text, *texts])),
    )


def test_edited_notice_matches_as_one_span_across_adjacent_diagonals(spark):
    words = MIT.text.split()
    reworded = " ".join(
        [
            *words[:12],
            "kindly",
            "and",
            *words[12:24],
            *words[25:36],
            "freely",
            *words[36:],
        ]
    )
    reordered = " ".join(
        word for pos in range(len(words) - 5, -1, -5) for word in words[pos : pos + 5]
    )
    docs = make_documents(
        spark,
        [
            f"{generate_text(1, 10)} {reworded} {generate_text(2, 10)} {MIT.text}",
            reordered,
            " ".join(words[:10]),
        ],
    )
    actual = collect_by_doc_id(find_licenses(docs, [MIT]))
    (first, second), n_words = actual[0]["matches"], len(re.findall(r"\w+", MIT.text))
    assert (first["start"], first["end"]) == (10, 12 + n_words) and 0.9 < first[
        "score"
    ] < 1 == second["score"]
    assert actual[1]["matches"] == actual[2]["matches"] == []
    assert (
        len(collect_by_doc_id(find_licenses(docs, [MIT], max_shift=0))[0]["matches"])
        == 1
    )


def test_finds_overlapping_matches_without_broadcasting_templates(spark, monkeypatch):
    monkeypatch.setattr(licenses, "BROADCAST_GRAMS", 0)
    templates = [
        Template("echo", "la la la la", exact=True),
        Template("word", "Über", exact=True),
        Template("none", "!"),
    ]
    matches = collect_by_doc_id(
        find_licenses(
            make_documents(spark, ["la la la la la Über über la la la"]), templates
        )
    )[0]["matches"]
    assert [(match["label"], match["start"]) for match in matches] == [
        ("echo", 0),
        ("echo", 1),
        ("word", 5),
    ]

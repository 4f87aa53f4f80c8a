"""Test the suffix automaton and benchmark leak detection against a brute-force sliding-window lookup."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    sha256,
    read_parquet_rows,
    read_document_texts,
    table,
)
from tunelake.llm import queries
from tunelake.llm.automaton import SuffixAutomaton
from tunelake.llm.decontamination import find_leaks, remove_leaks


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_leaks_reference(texts, items, window=10, coverage=1.0):
    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        size = min(window, math.ceil(coverage * len(words)))
        for pos in range(len(words) - size + 1 if words else 0):
            items_by_ngram[words[pos : pos + size]].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        hit_positions, item_ids = set(), set()
        for size in set(map(len, items_by_ngram)):
            for pos in range(len(words) - size + 1):
                if words[pos : pos + size] in items_by_ngram:
                    hit_positions.update(range(pos, pos + size))
                    item_ids |= items_by_ngram[words[pos : pos + size]]
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, item_ids - {None})
        )


def assert_report_matches(spark, corpus_dir):
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(corpus_dir, "benchmark")
    ]
    assert collect_by_doc_id(queries.contamination_report(spark, corpus_dir)) == {
        doc_id: {
            "n_words": n_words,
            "n_hit": len(hit_positions),
            "n_items": len(item_ids),
            "items_sha256": sha256(",".join(item_ids)),
            "contaminated": bool(hit_positions),
        }
        for doc_id, n_words, hit_positions, item_ids in find_leaks_reference(
            read_document_texts(corpus_dir), items
        )
    }


def generate_random_text(rng, max_words):
    return " ".join(
        rng.choices(["a", "B,", "é", "É", "4"], k=rng.randint(4, max_words))
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=100))
@settings(deadline=None, database=None)
def test_stream_returns_longest_match_at_each_position(sequences, stream):
    automaton = SuffixAutomaton([list(sequence.encode()) for sequence in sequences])
    _, match_lengths = automaton.stream(
        np.array(list(stream.encode()), np.int64), horizon=12
    )
    assert match_lengths.tolist() == [
        max(
            size
            for size in range(end + 1)
            if any(stream[end - size : end] in seq for seq in ["", *sequences])
        )
        for end in range(1, len(stream) + 1)
    ]


def test_report_matches_reference_on_corpus(spark, data_dir):
    assert_report_matches(spark, data_dir)


def test_report_matches_reference_on_edge_case_texts_and_items(spark, folder_of):
    rng, item = random.Random(1), generate_text(1, 30)
    items = [
        *enumerate(generate_random_text(rng, 16) for _ in range(40)),
        (9, "x"),
        (9, "x"),
        (100, None),
        (101, "?"),
        (102, item),
    ]
    items += [(103, item), (None, generate_text(2, 12))]
    fragments = [" ".join(item.split()[:5]), " ".join(item.split()[5:14])]
    texts = [
        *EDGE_CASE_TEXTS,
        *fragments,
        generate_text(2, 12),
        generate_text(3, 150_000) + " " + item.upper(),
    ]
    texts += [
        f"{generate_random_text(rng, 200)} {rng.choice(items)[1]}" for _ in range(100)
    ]
    assert_report_matches(spark, folder_of(documents=enumerate(texts), benchmark=items))


@pytest.mark.parametrize("block_bytes", [400, 10_000])
def test_window_and_coverage_thresholds_apply_regardless_of_block_size(
    spark, block_bytes
):
    rng = random.Random(2)
    items = list(enumerate(generate_random_text(rng, 20) for _ in range(25)))
    texts = [generate_random_text(rng, 150) for _ in range(60)] + EDGE_CASE_TEXTS
    thresholds = {"window": 5, "coverage": 0.75}
    actual = collect_by_doc_id(
        find_leaks(
            make_documents(spark, texts),
            table(spark, "benchmark", items),
            block_bytes=block_bytes,
            **thresholds,
        )
    )
    for doc_id, _, hit_positions, item_ids in find_leaks_reference(
        dict(enumerate(texts)), items, **thresholds
    ):
        leaks = actual[doc_id]["leaks"]
        assert [
            pos for leak in leaks for pos in range(leak["start"], leak["end"])
        ] == hit_positions
        assert actual[doc_id]["item_ids"] == item_ids
        for leak in leaks:
            leaked_text = (
                texts[doc_id].encode()[leak["byte_start"] : leak["byte_end"]].decode()
            )
            assert (
                tokenize(leaked_text)
                == tokenize(texts[doc_id])[leak["start"] : leak["end"]]
            )


def test_removes_only_leaked_spans(spark):
    benchmark = table(spark, "benchmark", [(1, "What is two plus two?")])
    texts = [
        "Él dijo: WHAT is two, plus two? Four.",
        "what is two plus two ü what is two plus two",
        "two plus",
        *EDGE_CASE_TEXTS,
    ]
    cleaned = collect_by_doc_id(remove_leaks(make_documents(spark, texts), benchmark))
    assert [cleaned[doc_id]["text"] for doc_id in range(len(texts))] == [
        "Él dijo: ? Four.",
        " ü ",
        *texts[2:],
    ]

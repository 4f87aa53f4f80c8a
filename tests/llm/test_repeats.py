"""Tests for the run-length index and substring deduplication against brute-force references."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
    sha256,
    read_document_texts,
)
from tunelake.llm import queries
from tunelake.llm.arrays import pack_texts
from tunelake.llm.repeats import locate_passages, remove_repeats
from tunelake.llm.run_index import RunIndex

PASSAGES = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=30).map(bytes),
    min_size=1,
    max_size=6,
)


def removal_masks(texts, window_size):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        hash(data[i : i + window_size])
        for data in encoded.values()
        for i in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded.items():
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1):
            if window_counts[hash(data[i : i + window_size])] > 1:
                removal_mask[i : i + window_size] = True
        yield doc_id, removal_mask, np.frombuffer(data, np.uint8)[
            ~removal_mask
        ].tobytes()


def assert_report_matches(spark, data_dir):
    assert collect_by_doc_id(queries.repeat_report(spark, data_dir)) == {
        doc_id: {
            "n_bytes": len(removal_mask),
            "n_removed": removal_mask.sum(),
            "n_spans": sum(
                is_removed for is_removed, _ in groupby(removal_mask.tolist())
            ),
            "kept_sha256": sha256(retained_bytes),
        }
        for doc_id, removal_mask, retained_bytes in removal_masks(
            read_document_texts(data_dir), 200
        )
    }


@given(PASSAGES)
@settings(deadline=None, database=None)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(passages):
    suffixes = [passage[i:] for passage in passages for i in range(len(passage))]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        RunIndex(*pack_texts(pa.array(passages))).matching_statistics().tolist()
        == expected
    )


def test_duplicate_texts_add_few_index_runs():
    baseline_runs, duplicated_runs = (
        len(RunIndex(*pack_texts(pa.array([generate_text(1, 300)] * copies))).heads)
        for copies in (1, 50)
    )
    assert duplicated_runs < baseline_runs + 50


def test_passages_cover_each_window_once_and_equal_windows_share_an_anchor():
    texts = [
        b"",
        b"short",
        generate_text(1, 12_000).encode(),
        b"a" * 500,
        b"xy" + generate_text(1, 50).encode(),
    ]
    anchors, positions = {}, []
    for row, start, length, anchor in zip(*locate_passages(pa.array(texts), 24, 4)):
        for offset in range(start, start + length - 23):
            assert (
                anchors.setdefault(texts[row][offset : offset + 24], anchor) == anchor
                and length < 48
            )
            positions.append((row, offset))
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 23)
    ]


def test_report_matches_reference_on_corpus(spark, data_dir):
    assert_report_matches(spark, data_dir)


def test_report_matches_reference_on_edge_cases_and_at_length_threshold(
    spark, folder_of
):
    below_threshold = generate_text(1, 60)[:199]
    at_threshold = generate_text(2, 60)[:200]
    split_text = generate_text(3, 100)
    long_text = generate_text(4, 100_000)
    texts = [
        f"<{below_threshold}>",
        f"({below_threshold})",
        f"<{at_threshold}>",
        f"({at_threshold})",
        split_text[:150],
        split_text[150:300],
        split_text[:300],
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "c" * 400_000,
        f"é{generate_text(5, 60)}",
        f"ɩ{generate_text(5, 60)}",
        long_text + long_text[1000:1300],
    ]
    assert_report_matches(
        spark, folder_of(documents=enumerate([*EDGE_CASE_TEXTS, *texts]))
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_splitting_skewed_anchors_preserves_results(spark, crowd):
    rng = random.Random(1)
    shared_text = generate_text(0, 12)
    texts = [generate_text(1, 40)] * 30 + [
        replace_random_words(generate_text(2, 60), seed, 3) for seed in range(30)
    ]
    texts += [
        generate_text(seed, 4)
        + shared_text[rng.randrange(30) : rng.randrange(30, 80)]
        + generate_text(-seed, 4)
        for seed in range(3, 90)
    ]
    actual = collect_by_doc_id(
        remove_repeats(
            make_documents(spark, texts), min_bytes=40, block_passages=50, crowd=crowd
        )
    )
    for doc_id, removal_mask, retained_bytes in removal_masks(
        dict(enumerate(texts)), 40
    ):
        assert actual[doc_id]["kept"] == retained_bytes
        spans = actual[doc_id]["removed"]
        assert [
            offset for span in spans for offset in range(span["start"], span["end"])
        ] == np.flatnonzero(removal_mask).tolist()

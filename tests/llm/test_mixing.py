"""Test source targets against a reference water-filling loop, and the guarantees of pivotal rounding."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    collect_rows,
    read_parquet_rows,
    table,
)
from tunelake.llm import mixing, queries
from tunelake.session import create_small_df


def compute_reference_targets(sizes):
    weights = {
        name: 1 + i % 3
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            name: budget * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_valid_mix(spark, corpus_dir):
    mix = collect_by_doc_id(queries.source_mix(spark, corpus_dir))
    rows_by_source = defaultdict(list)
    for row in read_parquet_rows(corpus_dir, "documents"):
        assert mix[row["doc_id"]]["size"] == len((row["text"] or "").encode().split())
        rows_by_source[row["source"]].append(mix.pop(row["doc_id"]))
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in compute_reference_targets(sizes).items():
        rows = rows_by_source[name]
        assert all(
            row["source_size"] == sizes[name] and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
    assert not mix


def test_mix_meets_targets_on_corpus(spark, data_dir):
    assert_valid_mix(spark, data_dir)


def test_mix_handles_skew_with_small_empty_and_null_sources(spark, folder_of):
    rows = [("w " * (1 + i % 40), "hot") for i in range(4000)]
    rows += [("w " * 300, name) for name in ["Z", "é", "😀", "￿", "", None] * 12]
    rows += [
        *((text, "odd") for text in EDGE_CASE_TEXTS),
        (None, "void"),
        ("w " * 200_000, "single"),
    ]
    assert_valid_mix(
        spark,
        folder_of(
            documents=[(i, text, None, name) for i, (text, name) in enumerate(rows)]
        ),
    )


def test_pivotal_rounding_preserves_total_size_and_expected_copies():
    rng = np.random.default_rng(0)
    copies = np.array([0.2, 1.5, 2.9, 1.0, 0.5, 0.5])
    sizes = np.array([3, 10, 1, 7, 4, 4])
    outcomes = np.array(
        [
            mixing.pivot(copies, sizes, rng.integers(0, 2**64, 6, np.uint64))
            for _ in range(3000)
        ]
    )
    assert (
        np.allclose(outcomes @ sizes, copies @ sizes)
        and (np.sum(outcomes % 1 > 0, axis=1) <= 1).all()
    )
    assert (np.abs(outcomes - copies) < 1).all() and np.abs(
        outcomes.mean(axis=0) - copies
    ).max() < 0.03


def test_deep_reduction_tree_meets_custom_weights_regardless_of_partitioning(spark):
    docs = table(
        spark,
        "documents",
        [(doc_id, "w " * 10, None, "abc"[doc_id % 3], None) for doc_id in range(300)],
    )
    weights = create_small_df(
        spark, [("a", 1.0), ("b", 3.0)], "source string, weight double"
    )
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(sizes, weights, share=0.6)
    plan = mixing.plan_mix(sizes, targets, fan_in=5)
    assert collect_by_doc_id(plan) == collect_by_doc_id(
        mixing.plan_mix(sizes.repartition(7), targets, fan_in=5)
    )
    mixed = collect_rows(mixing.apply_mix(docs, plan))
    assert Counter(row["source"] for row in mixed) == {"a": 45, "b": 135}
    assert len({(row["doc_id"], row["copy"]) for row in mixed}) == len(mixed)

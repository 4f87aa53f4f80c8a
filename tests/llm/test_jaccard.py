"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import count

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
    read_document_texts,
)
from tests.support import collect_sorted_tuples
from tunelake.llm import jaccard, queries, shingles
from tunelake.llm.components import connected_components
from tunelake.session import create_small_df


def brute_force_jaccard(texts, size=5, threshold_pct=80):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        shingle_sets[doc_id] = {
            b" ".join(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
    rows = {
        doc_id: {"n_shingles": len(shingle_set), "component_id": doc_id, "n_links": 0}
        for doc_id, shingle_set in shingle_sets.items()
    }
    for left, right in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        overlap = (
            len(shingle_sets[left] & shingle_sets[right])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            rows[left]["n_links"] += 1
            rows[right]["n_links"] += 1
            root_id, merged_id = sorted(
                rows[doc_id]["component_id"] for doc_id in (left, right)
            )
            for row in rows.values() if root_id < merged_id else ():
                row["component_id"] = (
                    root_id if row["component_id"] == merged_id else row["component_id"]
                )
    return rows


def test_groups_match_brute_force_on_corpus(spark, data_dir):
    assert collect_by_doc_id(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_jaccard(read_document_texts(data_dir))


def test_groups_match_brute_force_on_edge_cases(spark, folder_of):
    words = [f"w{i}" for i in range(400)]
    long_text = generate_text(1, 700_000)
    boundary_texts = [" ".join(words[:8]), " ".join(words[:9]), " ".join(words[:7])]
    chained_texts = [
        " ".join(words[start : start + 104]) for start in range(290, 9, -10)
    ]
    short_texts = [
        "a b",
        "A\tB\n",
        "a b c",
        "é",
        "É",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    corpus_dir = folder_of(
        documents=enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                *boundary_texts,
                *chained_texts,
                *short_texts,
                long_text,
                replace_random_words(long_text, 1, 99),
            ],
            -5,
        )
    )
    assert collect_by_doc_id(
        queries.near_duplicate_groups(spark, corpus_dir)
    ) == brute_force_jaccard(read_document_texts(corpus_dir))


@pytest.mark.parametrize("size, percent, group_sets", [(5, 80, 30), (2, 50, 4)])
def test_finds_all_pairs_with_skew_boilerplate_and_small_groups(
    spark, size, percent, group_sets
):
    rng = random.Random(1)
    texts = [generate_text(0, 50)] * 300 + [
        replace_random_words(generate_text(1, 120), seed, rng.randint(0, 4))
        for seed in range(5 * group_sets)
    ]
    texts += [
        f"{generate_text(0, 50)} {generate_text(seed, rng.randint(1, 30))}"
        for seed in range(10, 50)
    ]
    texts += [
        replace_random_words(
            generate_text(100 + seed % 25, 70), seed, rng.randint(0, 3)
        )
        for seed in range(100)
    ]
    rng.shuffle(texts)
    actual_df = jaccard.similar_documents(
        make_documents(spark, texts), size, percent, group_sets
    )
    expected = brute_force_jaccard(dict(enumerate(texts)), size, percent)
    assert collect_by_doc_id(actual_df) == expected
    deduplicated_df = jaccard.drop_near_duplicates(
        make_documents(spark, texts), size, percent, group_sets
    )
    assert collect_by_doc_id(deduplicated_df).keys() == {
        row["component_id"] for row in expected.values()
    }


def test_near_duplicates_form_one_cluster_and_only_non_members_are_candidates(spark):
    duplicates = [(doc_id, 42, 1, list(range(40))) for doc_id in range(1, 201)]
    non_members = [
        (500, 41, 1, list(range(1, 40))),
        (501, 41, 1, [0, *range(100, 140)]),
    ]
    shingle_sets = create_small_df(
        spark,
        duplicates + non_members,
        "doc_id long, n_shingles long, copies long, tokens array<long>",
    )
    members = jaccard.partition_sets(shingle_sets, 20)
    clusters = jaccard.regroup_by_cluster(members.filter("parts > 1"), 80, 20)
    assert Counter(row["family"] for row in collect_by_doc_id(clusters).values()) == {
        1: 200,
        None: 1,
    }
    regrouped = clusters.unionByName(
        members.filter("parts = 1"), allowMissingColumns=True
    )
    assert (
        collect_sorted_tuples(
            jaccard.find_cross_cluster_candidates(regrouped, 80), "doc_id"
        )
        == [(500,)] * 10
    )


def test_shared_shingles_are_independent_of_bucket_count(spark, monkeypatch):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(replace_random_words(generate_text(1, 60), seed, 2) for seed in range(9)),
        ],
    )
    single_bucket_result = collect_by_doc_id(shingles.shared_shingles(docs, 5))
    monkeypatch.setattr(shingles, "_BUCKET_BYTES", 8)
    assert collect_by_doc_id(shingles.shared_shingles(docs, 5)) == single_bucket_result


def test_prunes_groups_whose_token_union_cannot_match(spark):
    tokens_by_doc = {
        1: range(0, 20),
        2: range(1, 22),
        3: range(10, 31),
        4: range(0, 60),
    }
    rows = [
        (doc_id, len(tokens), list(tokens), 1.0, doc_id)
        for doc_id, tokens in tokens_by_doc.items()
    ]
    members = create_small_df(
        spark,
        rows,
        "doc_id long, n_shingles long, tokens array<long>, load double, group long",
    )
    assert collect_sorted_tuples(
        jaccard.qualifying_groups(members, jaccard.group_unions(members), 80),
        "doc_id",
        "group",
    ) == [(1, 2)]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = create_small_df(
        spark,
        [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 400)), (7, 7)],
        "a long, b long",
    )
    component_sizes = connected_components(edges).groupBy("component").agg(count("*"))
    assert collect_sorted_tuples(component_sizes) == [(0, 60), (100, 301)]

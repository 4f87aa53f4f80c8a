"""Tests for subword features and the quality classifier's accuracy on unseen documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_parquet_rows,
)
from tunelake.llm import queries
from tunelake.llm.quality import (
    QualitySettings,
    score_quality,
    iter_hashed_features,
    train_quality,
)
from tunelake.session import create_small_df

SETTINGS = QualitySettings(shard_bytes=20_000, steps_per_pass=500)


def text_of(number, words=50):
    """Generate sample text, made low-quality (uppercase, exclamation marks) when `number` is a multiple of 3."""
    return (
        generate_text(number, words)
        if number % 3
        else generate_text(number, words).upper().replace(" ", "!! ")
    )


def train(spark, docs):
    labels = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)),
        (None, 1),
        (200, None),
        (201, 7),
        (0, 0),
    ]
    return train_quality(
        docs, create_small_df(spark, labels, "doc_id long, label int"), SETTINGS
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark, map(text_of, range(250)))


@pytest.fixture(scope="module")
def model(spark, docs):
    return train(spark, docs)


def extract_feature_buckets(texts):
    rows, buckets = map(
        np.concatenate,
        zip(*iter_hashed_features(pa.array(texts, pa.string()), SETTINGS)),
    )
    return [sorted(buckets[rows == row].tolist()) for row in range(len(texts))]


def test_features_include_word_ngrams_char_ngrams_and_end_token():
    texts = [*EDGE_CASE_TEXTS, "a bc\ndéf  ghijkl", generate_text(1, 120_000)]
    for text, buckets in zip(texts, extract_feature_buckets(texts)):
        words = [word.decode() for word in (text or "").encode().split()]
        char_ngram_count = sum(
            max(0, len(word) + 3 - size) for word in words for size in (3, 4, 5)
        )
        assert len(buckets) == 1 + len(words) + len(words[1:]) + char_ngram_count
        assert buckets == extract_feature_buckets([" ".join(words)])[0]


def test_repeated_words_share_a_feature():
    first, second, baseline = map(
        set, extract_feature_buckets(["ab AB", "xy xy", "pq rs"])
    )
    assert len(first & second - baseline) == 1


def test_score_is_softmax_of_projected_mean_embedding(model):
    texts = [*EDGE_CASE_TEXTS, text_of(300), text_of(301)]
    exp_logits = np.exp(
        [
            model.vectors[buckets].mean(axis=0) @ model.output
            for buckets in extract_feature_buckets(texts)
        ]
    )
    assert np.allclose(
        model.scores(pa.array(texts)),
        exp_logits[:, 1] / exp_logits.sum(axis=1),
        atol=1e-5,
    )


def test_unseen_documents_are_classified_on_full_text(spark, model):
    texts = [
        *map(text_of, range(300, 360)),
        text_of(1, 2000) + " " + text_of(3, 200_000),
        None,
        "",
    ]
    scores = [
        row["score"]
        for _, row in sorted(
            collect_by_doc_id(
                score_quality(make_documents(spark, texts), model)
            ).items()
        )
    ]
    assert [score > 0.5 for score in scores[:61]] == [
        doc_id % 3 > 0 for doc_id in range(61)
    ]
    assert scores[61] == scores[62]


def test_model_is_independent_of_partitioning(spark, docs, model):
    assert np.array_equal(train(spark, docs.repartition(5)).vectors, model.vectors)


def test_held_out_labels_are_excluded_from_training(spark, folder_of):
    labels = [
        (doc_id, int(doc_id % 3 > 0))
        for doc_id in range(60)
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    report = queries.quality_scores(
        spark, folder_of(documents=enumerate(map(text_of, range(60))), labels=labels)
    )
    assert {row["score"] for row in collect_by_doc_id(report).values()} == {0.5}


def test_held_out_accuracy_on_corpus(spark, data_dir):
    report = collect_by_doc_id(queries.quality_scores(spark, data_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in report.values()
    )
    held_out_rows = [
        row
        for row in read_parquet_rows(data_dir, "labels")
        if report[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((1, 0.95), (0, 0.85)):
        is_correct = [
            report[row["doc_id"]]["predicted"] == label
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert np.mean(is_correct) >= min_recall

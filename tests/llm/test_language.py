"""Test code lengths against a byte-level reference PPM coder, and language predictions on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_parquet_rows,
    table,
)
from tunelake.llm import queries
from tunelake.llm.frames import bounded_sample
from tunelake.llm.language import (
    identify_languages,
    keep_known_languages,
    train_languages,
)

EXAMPLES = [
    (generate_text(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(8)
]


def make_labelled_documents(spark, examples):
    return table(
        spark,
        "documents",
        [(doc_id, *example, None, None) for doc_id, example in enumerate(examples)],
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_languages(
        make_labelled_documents(
            spark, [*EXAMPLES, ("no label", None), (None, "dd"), ("", "ee")]
        )
    )


def reference_code_length(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for data in (example.encode() for example in training_texts):
        for pos, byte in enumerate(data):
            for size in range(min(order, pos) + 1):
                counts_by_context[data[pos - size : pos]][byte] += 1
    bits, data = 0.0, (text or "").encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for size in range(min(order, pos), -1, -1):
            if counts := counts_by_context[data[pos - size : pos]]:
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / counts.get(byte, len(counts)))
                excluded |= counts.keys()
                if byte in counts:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4])
def test_code_lengths_match_reference_coder(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        "k",
        "ka",
        generate_text(99, 40),
        generate_text(99, 40, "bb") + " QQ " + generate_text(98, 9, "cc"),
    ]
    actual = train_languages(
        make_labelled_documents(spark, EXAMPLES), order
    ).code_lengths(pa.array(texts))
    training_texts = {
        lang: [text for text, label in EXAMPLES if label == lang] for lang in SYLLABLES
    }
    assert np.allclose(
        actual,
        [
            [
                reference_code_length(training_texts[lang], text, order)
                for lang in SYLLABLES
            ]
            for text in texts
        ],
    )


@pytest.mark.parametrize("context", [b"", b"k", b"aka", b"zzz", b"za "])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(b"\1" + context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_long_document_is_classified_on_full_text(spark, model):
    text = generate_text(1, 100_000, "aa") + " " + generate_text(1, 300_000, "cc")
    assert (
        collect_by_doc_id(identify_languages(make_documents(spark, [text]), model))[0][
            "lang_pred"
        ]
        == "cc"
    )


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_dropped(
    spark, model
):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS[:4], "совсем другой язык", generate_text(50, 20, "bb")]
    )
    predictions = collect_by_doc_id(identify_languages(docs, model))
    assert [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"])
        for doc_id in range(4)
    ] == [("und", 0.0)] * 4
    assert predictions[4]["lang_pred"] in SYLLABLES and list(model.trees) == list(
        SYLLABLES
    )
    assert list(collect_by_doc_id(keep_known_languages(docs, model))) == [5]


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = train_languages(
        make_labelled_documents(spark, [("same text", "yy"), ("same text", "xx")])
    )
    prediction = collect_by_doc_id(
        identify_languages(make_documents(spark, ["text"]), tied_model)
    )[0]
    assert (prediction["lang_pred"], prediction["score"]) == ("xx", 0.5)


def test_bounded_sample_respects_size_limit_and_keeps_every_language(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 3, 'rare', 'common') AS lang", "100 AS bytes"
    )
    counts = dict(
        bounded_sample(docs, col("lang"), col("bytes"), 100_000)
        .groupBy("lang")
        .count()
        .collect()
    )
    assert counts["rare"] == 3 and 400 < counts["common"] <= 500


def test_held_out_labels_are_excluded_from_training(spark, folder_of):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 30),
            "aa" if zlib.crc32(b"%d" % doc_id) % 5 else "leak",
        )
        for doc_id in range(40)
    ]
    report = collect_by_doc_id(
        queries.language_report(spark, folder_of(documents=rows))
    )
    assert {row["lang_pred"] for row in report.values()} == {"aa"}


def test_held_out_accuracy_on_corpus(spark, data_dir):
    report = collect_by_doc_id(queries.language_report(spark, data_dir))
    rows = read_parquet_rows(data_dir, "documents")
    assert all(
        report[row["doc_id"]]["held_out"]
        == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in rows
    )
    held_out_rows = [
        row
        for row in rows
        if report[row["doc_id"]]["held_out"] and row["lang"] and row["text"]
    ]
    assert (
        np.mean(
            [report[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out_rows]
        )
        > 0.95
    )

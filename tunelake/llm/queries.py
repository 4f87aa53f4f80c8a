"""Predefined reports. Each takes (spark, data_dir), runs one operator on a full table and summarises its output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from tunelake.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    mixing,
    pii,
    quality,
    repeats,
    secret_scan,
)
from tunelake.llm.frames import held_out
from tunelake.llm.license_templates import KEY_PHRASES
from tunelake.llm.neighbours import GraphIndex
from tunelake.llm.spans import spans_to_string
from tunelake.session import new_scratch_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory with at least the columns listed in TABLES."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_digest(
    scanned_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest_columns = sha2(spans_to_string(base_spans), 256).alias(
        "base_sha256"
    ), spans_to_string(col("spans")).alias("spans")
    return scanned_df.select("doc_id", *map(count_spans, kinds), *digest_columns)


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a hash of the known-format secret spans in each document, along with all detected spans."""
    scanned_df = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    kinds = [secret_format.kind for secret_format in secret_scan.FORMATS]
    return _span_digest(
        scanned_df, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the counts and a digest of the strictly formed personal data, and all spans found."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned_df = pii.find_personal_data(docs, pii.train_span_classifier(docs))
    return _span_digest(
        scanned_df,
        F.filter("spans", lambda span: span["certain"]),
        ("email", "ip", "card", "phone"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the 20% holdout set from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.train_languages(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings, new_scratch_path(spark, "graphs")).search(
        embeddings.filter(col("vec_id") % 20 == 0)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score the quality of every document, excluding the 20% holdout set from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_quality(
        docs, labels.filter(~held_out()).select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key phrase positions, all matched license labels and the best match score for each document."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    key_phrase_matches = F.filter(
        "matches", lambda match: match["template"] < len(KEY_PHRASES)
    )
    return licenses.find_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        size(key_phrase_matches).cast("long").alias("n_base"),
        array_min(key_phrase_matches["start"]).alias("first_word"),
        array_max(key_phrase_matches["start"]).alias("last_word"),
        format_labels(key_phrase_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document when source weights cycle through 1, 2 and 3."""
    plan_df = mixing.plan_cycled_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating 200-byte substrings, and a hash of the remaining text."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and a hash of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        "n_words",
        _total_span_length("leaks").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("leaks") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of direct matches."""
    return jaccard.similar_documents(read_corpus_table(spark, data_dir, "documents"))


REPORTS = (
    secret_report,
    personal_data_report,
    language_report,
    nearest_neighbours,
    quality_scores,
    license_report,
    source_mix,
    repeat_report,
    contamination_report,
    near_duplicate_groups,
)

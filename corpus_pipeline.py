"""Five-stage pipeline that builds a training mix from raw documents, materializing each stage as Parquet.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.llm import decontamination, jaccard, language, mixing, secret_scan
from tunelake.llm.frames import materialize_with_cleanup
from tunelake.llm.queries import read_corpus_table
from tunelake.session import release_checkpoints


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages."""
    return language.keep_known_languages(docs, language.train_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Documents without words are all kept."""
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items. Null and uncontaminated texts are unchanged."""
    return decontamination.remove_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a `[kind]` placeholder. Null texts and texts without secrets are unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights; the `copy` column numbers the copies."""
    return mixing.apply_mix(docs, mixing.plan_cycled_mix(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the materialized training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize_with_cleanup(stage(spark, docs, sf_dir)), docs
        release_checkpoints(previous_docs)
    return docs

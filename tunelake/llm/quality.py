"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed word and character n-grams, and a softmax layer maps that
mean to class probabilities. Tasks run stochastic gradient descent (SGD) on shards of the training data, and their
parameters are averaged after each epoch (Zinkevich et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from tunelake.llm.arrays import (
    CHUNK_BYTES,
    NOT_SPACE,
    HASH_MULTIPLIER,
    TokenizedTexts,
    counts_to_offsets,
    runs,
    mix64,
)
from tunelake.llm.frames import (
    BroadcastModel,
    apply_to_texts,
    bounded_sample,
    select_deduplicated,
    num_partitions_for,
    repartition_and_group,
    materialize_with_metrics,
)
from tunelake.session import release_checkpoints

_NUM_CLASSES = 2
_WHITESPACE_TO_SPACE = bytes(
    byte if NOT_SPACE[byte] else ord(" ") for byte in range(256)
)
# An odd multiplier with well-distributed bits: 2^32 divided by the golden ratio.
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class QualitySettings(NamedTuple):
    """Model and training hyperparameters. The classifier is fitted on at most `sample_bytes` of text."""

    bucket_bits: int = 17
    dimensions: int = 8
    longest_gram: int = 5
    sample_bytes: int = 24 << 20
    shard_bytes: int = 4 << 20
    passes: int = 3
    steps_per_pass: int = 3000
    learning_rate: float = 0.1
    seed: int = 0


def iter_hashed_features(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (row indices, hash buckets) for all features of the given texts.

    Features are lowercased words, word bigrams, character n-grams (n >= 3) of each space-padded word, and one
    end-of-text token, which is the only feature of an empty text. A bigram is hashed by the difference of its word
    hashes, so all immediately repeated words share a bucket and repetition is detected regardless of vocabulary.
    """
    rows = np.arange(len(texts))
    words = TokenizedTexts(texts, NOT_SPACE)
    yield rows, np.zeros(len(texts), np.int64)
    word_rows = np.repeat(rows, words.counts)
    word_hashes = words.hashes()
    bigram_mask = word_rows[1:] == word_rows[:-1]
    for feature_rows, hashes in (
        (word_rows, word_hashes),
        (word_rows[1:][bigram_mask], np.diff(word_hashes)[bigram_mask]),
    ):
        yield feature_rows, (
            mix64(hashes + HASH_MULTIPLIER) >> np.uint64(64 - settings.bucket_bits)
        ).view(np.int64)
    normalised = [
        (text or b"").translate(_WHITESPACE_TO_SPACE).decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    code_points = np.frombuffer(
        f" {' '.join(normalised)}{' ' * settings.longest_gram}".encode("utf-32-le"),
        np.uint32,
    )
    offsets = counts_to_offsets([len(text) + 1 for text in normalised])
    for start in range(0, offsets[-1], CHUNK_BYTES):
        stop = min(start + CHUNK_BYTES, offsets[-1])
        feature_rows = np.repeat(rows, np.diff(np.clip(offsets, start, stop)))
        hashes = (
            code_points[start:stop] * _NGRAM_HASH_MULTIPLIER
            + code_points[start + 1 : stop + 1]
        ) * _NGRAM_HASH_MULTIPLIER
        within_word = True
        for last_pos in range(2, settings.longest_gram):
            within_word = within_word & (
                code_points[start + last_pos - 1 : stop + last_pos - 1] != ord(" ")
            )
            hashes = (
                hashes + code_points[start + last_pos : stop + last_pos]
            ) * _NGRAM_HASH_MULTIPLIER
            valid_idx = np.flatnonzero(within_word)
            yield feature_rows[valid_idx], (
                hashes[valid_idx] >> np.uint32(32 - settings.bucket_bits)
            ).astype(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class QualityModel(NamedTuple):
    """One embedding per hash bucket, and an output matrix that maps the mean embedding to the two class logits."""

    settings: QualitySettings
    vectors: np.ndarray
    output: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of label 1. The output layer is linear, so it can precede mean pooling."""
        margins = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(
            np.float64
        )
        sums, counts = np.zeros((2, len(texts)))
        for rows, buckets in iter_hashed_features(texts, self.settings):
            sums += np.bincount(rows, margins[buckets], len(texts))
            counts += np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
        return pa.array(
            _softmax(np.stack([np.zeros(len(texts)), sums / counts], axis=1))[:, 1]
        )

    def _bag(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buckets, counts = runs(
            np.sort(
                np.concatenate(
                    [
                        buckets
                        for _, buckets in iter_hashed_features(text, self.settings)
                    ]
                )
            )
        )
        return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)

    def descend(self, examples: pa.Table, epoch: int) -> QualityModel:
        """Return the model after one SGD epoch on (doc_id, text, label) rows. The rate decays to 0 over all epochs."""
        settings = self.settings
        vectors = self.vectors.copy()
        output = self.output.copy()
        sorted_examples = examples.sort_by("doc_id")
        texts = sorted_examples["text"].combine_chunks()
        targets = np.eye(_NUM_CLASSES, dtype=np.float32)[
            sorted_examples["label"].to_numpy()
        ]
        feature_bags = [self._bag(texts[row : row + 1]) for row in range(len(texts))]
        num_steps = max(settings.steps_per_pass, len(feature_bags))
        order = np.random.default_rng([settings.seed, epoch]).permutation(
            num_steps
        ) % len(feature_bags)
        for step, row in enumerate(order):
            learning_rate = settings.learning_rate * (
                1 - (epoch + step / num_steps) / settings.passes
            )
            buckets, frequencies = feature_bags[row]
            embeddings = vectors.take(buckets, axis=0)
            hidden = frequencies @ embeddings
            error = learning_rate * (_softmax(hidden @ output) - targets[row])
            # L2-normalise the frequencies, since plain SGD updates barely change a mean of thousands of embeddings.
            vectors[buckets] = embeddings - np.outer(
                frequencies / np.linalg.norm(frequencies), output @ error
            )
            output -= np.outer(hidden, error)
        return QualityModel(settings, vectors, output)


def _train_and_average_shards(
    model: QualityModel, sharded_df: DataFrame, epoch: int
) -> QualityModel:
    broadcast_model = BroadcastModel(sharded_df.sparkSession, model)

    def train_shard(examples: pa.Table) -> pa.Table:
        _, vectors, output = broadcast_model.load().descend(examples, epoch)
        return pa.table(
            {
                "shard": examples["shard"][:1],
                "vectors": [vectors.tobytes()],
                "output": [output.tobytes()],
            }
        )

    shard_models = (
        repartition_and_group(sharded_df, "shard")
        .applyInArrow(train_shard, "shard long, vectors binary, output binary")
        .toArrow()
    )

    def average_weights(name: str) -> np.ndarray:
        shard_weights = [
            np.frombuffer(blob.as_buffer(), np.float32)
            for blob in shard_models.sort_by("shard")[name]
        ]
        return np.mean(shard_weights, axis=0).reshape(getattr(model, name).shape)

    return (
        QualityModel(
            model.settings, average_weights("vectors"), average_weights("output")
        )
        if len(shard_models)
        else model
    )


def train_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a binary classifier on (doc_id, text) rows joined to their (doc_id, label) rows.

    Rows with a null id, or a label that is null or not 0 or 1, are dropped. Both inputs are deduplicated by doc_id.
    With no training examples, every text scores 0.5. Training is deterministic regardless of input partitioning.
    """
    valid_labels_df = select_deduplicated(
        labels.filter(col("label").isin(0, 1)), "doc_id", "label"
    )
    texts_df = select_deduplicated(docs, "doc_id", "text")
    # Sample using document sizes, so that only the sampled texts need to be shuffled.
    sizes_df = texts_df.select("doc_id", octet_length("text").alias("bytes")).join(
        valid_labels_df, "doc_id"
    )
    sampled_ids_df = bounded_sample(
        sizes_df, lit("all"), col("bytes"), settings.sample_bytes
    )
    examples_df = texts_df.join(broadcast(sampled_ids_df), "doc_id").withColumn(
        "label", col("label").cast("int")
    )
    train_df, metrics = materialize_with_metrics(examples_df, bytes=F.sum("bytes"))
    num_shards = num_partitions_for(metrics["bytes"], settings.shard_bytes)
    sharded_df = train_df.withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)))
    output = (
        np.random.default_rng(settings.seed)
        .normal(size=(settings.dimensions, _NUM_CLASSES))
        .astype(np.float32)
    )
    model = QualityModel(
        settings,
        np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32),
        output,
    )
    for epoch in range(settings.passes):
        model = _train_and_average_shards(model, sharded_df, epoch)
    release_checkpoints(train_df)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability of label 1, based only on the full `text`. Null text counts as empty.

    Rows are scored independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Other columns pass through, including nulls; an existing `score` is overwritten.
    """
    return docs.withColumn(
        "score", apply_to_texts(docs.sparkSession, model, QualityModel.scores, "double")
    )

"""Finding personal data by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Labelers vote on every candidate span of the corpus. Spark counts the distinct ballots, expectation-maximisation
estimates from those counts how far each labeler can be trusted, and its soft labels train the span classifier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunelake.llm.arrays import to_list_array, to_struct_array
from tunelake.llm.frames import apply_to_texts, map_text_chunks
from tunelake.llm.pii_labelers import KINDS, LABELERS, Candidate, find_candidates
from tunelake.llm.spans import redact

# A vote vector holds a span's categorical features (kind, length bucket, token count bucket) followed by the votes.
# There are at most 8 * 4 * 4 * 3^6 (about 93,000) distinct vote vectors, regardless of corpus size.
_TRAIT_VALUES = (len(KINDS), 4, 4)
_SPANS = "array<struct<start int, rank int, end int, kind string, certain boolean, probability double>>"

# Priors for labeler accuracy and the positive rate, and their strength as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_SHARE = 0.25
_PRIOR_VOTES = 20
# Assume that labelers are better than chance but imperfect, and that a span with no positive votes is probably not PII.
_RELIABILITY_RANGE = (0.6, 0.99)
_SHARE_RANGE = (0.1, 0.4)


def _build_vote_vector(span: Candidate) -> tuple[int, ...]:
    num_tokens = len(re.findall(r"\w+", span.value))
    features = (
        KINDS.index(span.kind),
        min(len(span.value) // 8, 3),
        min(num_tokens - 1, 3),
    )
    return *features, *(labeler(span) for labeler in LABELERS)


def _as_matrix(vote_vectors: list) -> np.ndarray:
    return np.array(vote_vectors, np.int64).reshape(
        -1, len(_TRAIT_VALUES) + len(LABELERS)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy, each kind's positive rate and each vote vector's soft label using EM."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    positive_rates = np.full(len(KINDS), _PRIOR_SHARE)
    vote_counts = counts @ (votes != 0)
    candidate_counts = np.bincount(kinds, counts, len(KINDS))
    for _ in range(iterations):
        soft_labels = _sigmoid(
            _logit(positive_rates)[kinds] + votes @ _logit(reliabilities)
        )
        expected_correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        expected_positives = np.bincount(kinds, counts * soft_labels, len(KINDS))
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            vote_counts + _PRIOR_VOTES
        )
        reliabilities = np.clip(accuracies, *_RELIABILITY_RANGE)
        positive_rates = np.clip(
            (expected_positives + _PRIOR_VOTES * _PRIOR_SHARE)
            / (candidate_counts + _PRIOR_VOTES),
            *_SHARE_RANGE,
        )
    return reliabilities, positive_rates, soft_labels


class SpanClassifier:
    """Logistic regression on a span's categorical features and votes, fitted to the label model's soft labels.

    The weights are regularised towards those of the label model, which apply where the corpus has no examples.
    """

    def __init__(self, vote_vectors: np.ndarray, counts: np.ndarray, steps: int = 20):
        reliabilities, positive_rates, labels = estimate_reliabilities(
            vote_vectors[:, 0], vote_vectors[:, len(_TRAIT_VALUES) :], counts
        )
        self.reliabilities = {
            labeler.__name__: float(value)
            for labeler, value in zip(LABELERS, reliabilities)
        }
        # Augment the data by masking one vote at a time, so the categorical features can compensate for an abstention.
        vote_masks = np.eye(vote_vectors.shape[1], dtype=bool)[len(_TRAIT_VALUES) :]
        features = self._features(
            np.concatenate(
                [vote_vectors, *(vote_vectors * ~mask for mask in vote_masks)]
            )
        )
        labels = np.tile(labels, len(vote_masks) + 1)
        counts = np.concatenate([counts, np.tile(counts / 20, len(vote_masks))])
        prior_weights = np.concatenate(
            [
                _logit(positive_rates),
                np.zeros(sum(_TRAIT_VALUES[1:])),
                _logit(reliabilities),
            ]
        )
        l2_strength = 1 + 0.01 * counts.sum()
        hessian_bound = features.T * counts / 4 @ features + l2_strength * np.eye(
            len(prior_weights)
        )
        self.weights = prior_weights.copy()
        for _ in range(steps):
            errors = counts * (_sigmoid(features @ self.weights) - labels)
            self.weights -= np.linalg.solve(
                hessian_bound,
                errors @ features + l2_strength * (self.weights - prior_weights),
            )

    @staticmethod
    def _features(vote_vectors: np.ndarray) -> np.ndarray:
        one_hot = [
            np.eye(cardinality)[vote_vectors[:, column]]
            for column, cardinality in enumerate(_TRAIT_VALUES)
        ]
        return np.hstack([*one_hot, vote_vectors[:, len(_TRAIT_VALUES) :]])

    def spans(self, texts: pa.Array) -> pa.Array:
        candidates = [
            (
                row,
                span.start,
                span.start + len(span.value),
                span.certain,
                *_build_vote_vector(span),
            )
            for row, text in enumerate(texts.to_pylist())
            for span in find_candidates(text or "")
        ]
        row, start, end, certain = (
            np.array([candidate[:4] for candidate in candidates], np.int32)
            .reshape(-1, 4)
            .T
        )
        vote_vectors = _as_matrix([candidate[4:] for candidate in candidates])
        rank = vote_vectors[:, 0].astype(np.int32)
        probability = _sigmoid(self._features(vote_vectors) @ self.weights)
        order = np.lexsort((end, rank, start, row))
        pii_idx = order[((certain > 0) | (probability >= 0.5))[order]]
        spans = to_struct_array(
            start=start[pii_idx],
            rank=rank[pii_idx],
            end=end[pii_idx],
            kind=pa.array(KINDS).take(rank[pii_idx]),
            certain=certain[pii_idx] > 0,
            probability=probability[pii_idx],
        )
        return to_list_array(spans, np.bincount(row[pii_idx], minlength=len(texts)))


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train a classifier on the votes for all candidate spans in `text`. Requires no labels and accepts empty input."""

    def count_vote_vectors(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if counts := Counter(
            _build_vote_vector(span)
            for text in chunk["text"].to_pylist()
            for span in find_candidates(text or "")
        ):
            yield pa.record_batch(
                {"ballot": list(counts), "times": list(counts.values())}
            )

    partial_counts_df = map_text_chunks(
        docs.select("text"), count_vote_vectors, "ballot array<long>, times long"
    )
    total_counts = sorted(partial_counts_df.groupBy("ballot").sum("times").collect())
    return SpanClassifier(
        _as_matrix([row[0] for row in total_counts]),
        np.array([row[1] for row in total_counts], float),
    )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add `spans`, the personal data in each whole `text`, in code points and ordered by start and kind.

    Strictly formed email and IP addresses, card and international phone numbers are `certain` and always
    reported. The classifier adds the other candidates whose `probability` is at least one half.

    Rows are scanned on their own and without a shuffle, so repeated rows stay and an empty table stays empty. A
    null or empty text has no spans. Other columns pass through, null or not; one named `spans` is replaced.
    """
    return docs.withColumn(
        "spans",
        apply_to_texts(docs.sparkSession, classifier, SpanClassifier.spans, _SPANS),
    )


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Run `find_personal_data` and replace each span in `text` with its kind in brackets. Null text stays null."""
    return find_personal_data(docs, classifier).withColumn(
        "text", redact(col("text"), col("spans"))
    )

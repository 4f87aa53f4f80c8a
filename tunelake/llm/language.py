"""Language identification using prediction by partial matching (PPM): pick the model that best compresses a text.

The models are byte context trees with escape method C and exclusion (Cleary and Witten, 1984; Moffat, 1990).
Spark counts the contexts; the counts are then frozen, so any task can score any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, octet_length

from tunelake.llm.arrays import (
    CHUNK_BYTES,
    lookup_sorted,
    pack_texts,
    run_starts,
    runs,
    to_struct_array,
)
from tunelake.llm.frames import apply_to_texts, bounded_sample, map_text_chunks

UNDETERMINED = "und"
MAX_ORDER = 4
# An n-gram and its text's row index within the chunk are packed into one 63-bit sort key.
_ROW_BITS = 62 - 8 * (MAX_ORDER + 1)
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def _suffix(ngrams: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Return the last `size` bytes of each n-gram. N-grams are encoded as a sentinel 1 bit, then the bytes in order."""
    sentinel = np.int64(1) << (8 * size)
    return ngrams & (sentinel - 1) | sentinel


def _iter_longest_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (n-grams, row indices): each byte with up to `order` preceding bytes from the same text."""
    data, offsets = pack_texts(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), CHUNK_BYTES):
        stop = min(start + CHUNK_BYTES, len(data))
        ngrams = np.ones(stop - start, np.int64)
        for i in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[start + i : stop + i]
        for size in range(order, 0, -1):
            truncate_idx = offsets + (size - 1 - start)
            truncate_idx = truncate_idx[
                (truncate_idx >= 0) & (truncate_idx < len(ngrams))
            ]
            ngrams[truncate_idx] = _suffix(ngrams[truncate_idx], size)
        yield ngrams, np.repeat(
            np.arange(len(texts)), np.diff(np.clip(offsets, start, stop))
        )


class ContextTree:
    """Next-byte counts for each context of up to `order` bytes in one language, stored in sorted arrays."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(ngrams)
        self.order = order
        self.grams = ngrams[sort_idx]
        self.counts = counts[sort_idx]
        context_starts = run_starts(self.grams >> 8)
        self.contexts, self.distinct = runs(self.grams >> 8)
        self.totals = np.add.reduceat(self.counts, context_starts)
        # An escape excludes the bytes seen in a context, so their counts are subtracted from the shorter context's total.
        sizes = np.searchsorted(1 << 8 * np.arange(1, order + 2), self.grams, "right")
        suffix_idx, _ = lookup_sorted(
            self.grams, _suffix(self.grams, np.maximum(sizes - 1, 1))
        )
        self.excluded = np.add.reduceat(self.counts[suffix_idx], context_starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for size in range(self.order + 1, 0, -1):
            rows = np.flatnonzero(pending & (ngrams >= 1 << 8 * size))
            node, has_context = lookup_sorted(
                self.contexts, _suffix(ngrams[rows], size) >> 8
            )
            rows, node = rows[has_context], node[has_context]
            ngram_idx, seen = lookup_sorted(self.grams, _suffix(ngrams[rows], size))
            denominator = self.totals[node] - excluded[rows] + self.distinct[node]
            bits[rows] += np.log2(
                denominator
                / np.where(seen, self.counts[ngram_idx], self.distinct[node])
            )
            excluded[rows], pending[rows] = self.excluded[node], ~seen
        bits[pending] += np.log2(max(1, 256 - self.distinct[0]))
        return bits


class LanguageModel:
    """A language classifier with one frozen context tree per language."""

    def __init__(self, trees: dict[str, ContextTree], order: int):
        self.trees = dict(sorted(trees.items()))
        self.order = order

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each full text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, rows in _iter_longest_ngrams(texts, self.order):
            pairs, pair_counts = runs(np.sort(ngrams << _ROW_BITS | rows))
            unique_ngrams, doc_frequencies = runs(pairs >> _ROW_BITS)
            rows = pairs & (1 << _ROW_BITS) - 1
            for column, tree in enumerate(self.trees.values()):
                ngram_bits = np.repeat(
                    tree.code_lengths(unique_ngrams), doc_frequencies
                )
                bits[:, column] += np.bincount(
                    rows, ngram_bits * pair_counts, len(texts)
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.array([*self.trees, UNDETERMINED], dtype=object)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        is_classifiable = np.asarray(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        ) & bool(self.trees)
        min_bits = bits.min(axis=1)
        return to_struct_array(
            lang_pred=pa.array(
                labels[np.where(is_classifiable, bits.argmin(axis=1), -1)], pa.string()
            ),
            score=np.where(
                is_classifiable, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0.0
            ),
            bits_per_byte=pa.array(
                min_bits / np.maximum(np.diff(pack_texts(texts)[1]), 1),
                mask=~is_classifiable,
            ),
        )


def train_languages(
    labelled: DataFrame, order: int = 3, sample_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a classifier on (doc_id, text, lang) rows, ignoring those with a null language or a null or empty text.

    Training uses a sample of full texts, with the `sample_bytes` budget split equally across languages.
    This limits the model to `order + 1` counts per sampled byte, and far fewer in practice.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")

    def count_ngrams(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lang in pc.unique(chunk["lang"]):
            for longest, _ in _iter_longest_ngrams(
                chunk["text"].filter(pc.equal(chunk["lang"], lang)), order
            ):
                for size in range(1, order + 2):
                    ngrams, counts = runs(
                        np.sort(_suffix(longest[longest >= 1 << 8 * size], size))
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "times": counts,
                        }
                    )

    examples = labelled.select("doc_id", "text", "lang").filter(
        isnotnull("lang") & (col("text") != "")
    )
    sample = bounded_sample(examples, col("lang"), octet_length("text"), sample_bytes)
    partial_counts = map_text_chunks(
        sample, count_ngrams, "lang string, gram long, times long"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    trees = {}
    for lang in pc.unique(ngram_counts["lang"]):
        lang_counts = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        trees[lang.as_py()] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["times"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and `bits_per_byte`, based only on the full `text`.

    Texts that are null or contain no letters get `und`, score 0 and null `bits_per_byte`, as do all texts if the
    model has no languages. Ties go to the first language in code point order. Rows are scored independently without
    a shuffle, so duplicates are preserved and empty input produces empty output. Other columns pass through unless
    they share a name with an output column.
    """
    prediction = apply_to_texts(
        docs.sparkSession, model, LanguageModel.predict, _PREDICTION_SCHEMA
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, max_bits: float = 8
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score` and needs at most `max_bits` bits per byte."""
    prediction = apply_to_texts(
        docs.sparkSession, model, LanguageModel.predict, _PREDICTION_SCHEMA
    )
    return docs.filter(
        (prediction["score"] >= min_score) & (prediction["bits_per_byte"] <= max_bits)
    )

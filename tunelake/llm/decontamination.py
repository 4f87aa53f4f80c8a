"""Benchmark decontamination: find and remove benchmark passages in training texts using a suffix automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tunelake.llm.arrays import (
    ALPHANUMERIC,
    TokenizedTexts,
    expand_row_indices,
    to_list_array,
    merge_spans,
    runs,
    to_struct_array,
)
from tunelake.llm.automaton import UNKNOWN, SuffixAutomaton
from tunelake.llm.frames import (
    apply_to_texts,
    num_partitions_for,
    materialize_with_cleanup,
    unused_column_name,
    with_text,
)
from tunelake.llm.spans import let, running_max_ends, prefix_scan
from tunelake.session import release_checkpoints

# Word and byte offsets are zero-based; end offsets are exclusive.
_LEAKS_TYPE = "array<struct<start int, end int, byte_start int, byte_end int>>"
_FINDINGS_SCHEMA = f"n_words long, item_ids array<string>, leaks {_LEAKS_TYPE}"
_LOW_32_MASK = (1 << 32) - 1


def _distinct_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs, _ = runs(np.sort(high << 32 | low))
    return pairs >> 32, pairs & _LOW_32_MASK


class ItemIndex:
    """A suffix automaton over a block of benchmark items, with an inverted index from n-grams to items."""

    def __init__(self, items: pa.Table, window: int, coverage: float):
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        tokens = np.asarray(encoded.indices, dtype=np.int64)
        self._ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        self._window = window
        self._automaton = SuffixAutomaton(
            sequence.tolist() for sequence in np.split(tokens, words.offsets[1:-1])
        )
        ngram_lengths = np.clip(
            np.ceil(np.round(coverage * words.counts, 9)), 1, window
        ).astype(np.int64)
        item_idx, positions = expand_row_indices(words.counts)
        states, _ = self._stream(tokens, item_idx)
        self._holders = {}
        for length in np.unique(ngram_lengths[words.counts > 0]).tolist():
            is_ngram_end = (ngram_lengths[item_idx] == length) & (
                positions >= length - 1
            )
            self._holders[length] = _distinct_pairs(
                self._automaton.shorten(states[is_ngram_end], length),
                item_idx[is_ngram_end],
            )

    def _stream(
        self, tokens: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the automaton over many texts, with a separator token so that no match spans two texts."""
        positions = np.arange(len(tokens)) + rows
        separated_tokens = np.full(positions.max(initial=0) + 1, UNKNOWN)
        separated_tokens[positions] = tokens
        states, match_lengths = self._automaton.stream(separated_tokens, self._window)
        return states[positions], match_lengths[positions]

    def _occurrences(
        self, tokens: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each n-gram length, yield the first and last word index of each match and the matched (row, item) pairs."""
        states, match_lengths = self._stream(tokens, rows)
        yield (np.zeros(0, np.int64),) * 4
        for length, (ngram_states, items) in self._holders.items():
            last = np.flatnonzero(match_lengths >= length)
            match_states = self._automaton.shorten(states[last], length)
            is_indexed = np.searchsorted(
                ngram_states, match_states, "right"
            ) > np.searchsorted(ngram_states, match_states)
            last = last[is_indexed]
            row_idx, match_states = _distinct_pairs(
                rows[last], match_states[is_indexed]
            )
            posting_starts = np.searchsorted(ngram_states, match_states)
            pair_idx, positions = expand_row_indices(
                np.searchsorted(ngram_states, match_states, "right") - posting_starts
            )
            yield last - length + 1, last, row_idx[pair_idx], items[
                posting_starts[pair_idx] + positions
            ]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        tokens = np.asarray(
            pc.index_in(words.strings(), self._vocabulary).fill_null(UNKNOWN)
        )
        rows = np.repeat(np.arange(len(texts)), words.counts)
        first, last, row_idx, item_idx = map(
            np.concatenate, zip(*self._occurrences(tokens, rows))
        )
        start, end, span_rows = merge_spans(first, last + 1, rows[last])
        row_idx, item_idx = _distinct_pairs(row_idx, item_idx)
        leaks = to_struct_array(
            start=(start - words.offsets[span_rows]).astype(np.int32),
            end=(end - words.offsets[span_rows]).astype(np.int32),
            byte_start=(words.starts[start] - words.text_offsets[span_rows]).astype(
                np.int32
            ),
            byte_end=(words.ends[end - 1] - words.text_offsets[span_rows]).astype(
                np.int32
            ),
        )
        return to_struct_array(
            n_words=words.counts,
            item_ids=to_list_array(
                self._ids.take(item_idx), np.bincount(row_idx, minlength=len(texts))
            ),
            leaks=to_list_array(leaks, np.bincount(span_rows, minlength=len(texts))),
        )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(isnotnull("text"))
        .distinct()
    )
    num_blocks = num_partitions_for(
        items.agg(F.sum(octet_length("text") + 16)).first()[0], block_bytes
    )
    for block_idx in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).toArrow()


def _merge_leak_spans(leaks: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array of leaks."""

    def merge(max_ends: Column, max_byte_ends: Column) -> Column:
        indices = transform(leaks, lambda _, i: i)
        first_indices = F.filter(
            indices, lambda i: (i == 0) | (leaks[i]["start"] > max_ends[i])
        )
        last_indices = F.filter(
            indices,
            lambda i: coalesce(get(leaks, i + 1)["start"] > max_ends[i + 1], lit(True)),
        )
        return zip_with(
            first_indices,
            last_indices,
            lambda first, last: leaks[first]
            .withField("end", max_ends[last + 1])
            .withField("byte_end", max_byte_ends[last]),
        )

    max_byte_ends_expr = prefix_scan(leaks["byte_end"], greatest)
    return let(
        running_max_ends(leaks),
        lambda max_ends: let(
            max_byte_ends_expr, lambda max_byte_ends: merge(max_ends, max_byte_ends)
        ),
    )


def _merge_findings(previous: Column, current: Column) -> Column:
    leaks = let(
        sort_array(concat(previous["leaks"], current["leaks"])), _merge_leak_spans
    )
    return current.withField(
        "item_ids", concat(previous["item_ids"], current["item_ids"])
    ).withField("leaks", leaks)


def _with_findings(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "The window must be at least 1 and the coverage above 0 and at most 1"
        )
    previous_checkpoints = []
    for block_idx, items in enumerate(_iter_item_blocks(benchmark, block_bytes)):
        findings = apply_to_texts(
            docs.sparkSession,
            ItemIndex(items, window, coverage),
            ItemIndex.scan,
            _FINDINGS_SCHEMA,
        )
        if block_idx:
            docs = materialize_with_cleanup(docs)
            findings = _merge_findings(col(name), findings)
            release_checkpoints(*previous_checkpoints)
            previous_checkpoints = [docs]
        docs = docs.withColumn(name, findings)
    return docs


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add `n_words`, `leaks` (leaked spans as word and byte offsets) and `item_ids` (sorted as strings).

    Texts and (item_id, text) benchmark items are tokenized into words: runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. A match counts as a leak if it is at least `window` words long (default 10) or
    covers at least the fraction `coverage` of an item (default 1.0). Each automaton indexes about `block_bytes` of
    items (default 4 MB); a larger benchmark takes one pass over the documents per block. Documents are never shuffled.

    Null or empty texts and items have no words and never match. Items with a null id produce leaks but are omitted
    from `item_ids`. Duplicate items count once, duplicate documents are kept, and an empty input on either side
    produces no leaks. Other columns pass through unless an added column has the same name.
    """
    findings = col("leaks")
    item_ids = sort_array(array_distinct(array_compact(findings["item_ids"])))
    scanned_docs = _with_findings(docs, "leaks", benchmark, **options)
    return scanned_docs.withColumns(
        {
            "n_words": findings["n_words"],
            "item_ids": item_ids,
            "leaks": findings["leaks"],
        }
    )


def _remove_leak_spans(text: Column, leaks: Column) -> Column:
    """Remove the leaked spans from the text. Spans align with word boundaries, so no multi-byte character is split."""

    def extract_segment(data: Column, i: Column) -> Column:
        start = coalesce(get(leaks, i - 1)["byte_end"], lit(0))
        end = coalesce(get(leaks, i)["byte_start"], F.length(data))
        return substring(data, start + 1, end - start).cast("string")

    indices = F.sequence(lit(0), size(leaks))
    clean_segments = let(
        text.cast("binary"),
        lambda data: transform(indices, lambda i: extract_segment(data, i)),
    )
    return when(size(leaks) > 0, array_join(clean_segments, "")).otherwise(text)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Remove the spans that `find_leaks` reports from `text`, keeping all rows and columns. Null text stays null."""
    findings_col = unused_column_name(docs)
    cleaned_text = let(
        col(findings_col)["leaks"], lambda leaks: _remove_leak_spans(col("text"), leaks)
    )
    return with_text(
        _with_findings(docs, findings_col, benchmark, **options), cleaned_text
    ).drop(findings_col)

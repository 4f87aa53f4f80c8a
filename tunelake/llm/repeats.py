"""Exact substring deduplication: remove long repeated strings from a corpus using per-block run-length indexes.

1. Each window of `min_bytes` gets a content-defined anchor, its minimum n-gram hash (Schleimer et al., 2003).
   Consecutive windows with the same anchor form a passage, so equal windows lie in passages with equal anchors.
2. Passages with a unique anchor cannot repeat. The rest are extracted and hash-partitioned into blocks by anchor.
3. For skewed anchors, identical passages are deduplicated and the distinct ones are split again with longer n-grams.
4. Each block is indexed, its matching statistics give the repeated spans, and these are joined back to the documents.

Hashes only determine partitioning. Every match is computed on the raw bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tunelake.llm.arrays import (
    HASH_MULTIPLIER,
    expand_row_indices,
    to_list_array,
    merge_spans,
    counts_to_offsets,
    pack_texts,
    mix64,
    to_struct_array,
)
from tunelake.llm.frames import (
    map_text_chunks,
    select_deduplicated,
    num_partitions_for,
    repartition_and_group,
    materialize_with_cleanup,
    materialize_with_metrics,
)
from tunelake.llm.run_index import RunIndex
from tunelake.operators.ranking import union_all
from tunelake.session import release_checkpoints

_LOCATIONS_SCHEMA = "doc_id long, start int, length int, anchor long"
_PASSAGES_SCHEMA = "doc_id long, start int, anchor long, text binary"
_REPEAT_SPANS_SCHEMA = "doc_id long, start int, end int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary"
)
# Number of windows hashed per segment, small enough to fit in the CPU cache.
_SEGMENT_BYTES = 1 << 15
_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64) * HASH_MULTIPLIER) | np.uint64(1)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on each pass."""
    covered = 1
    while (step := min(covered, width - covered)) > 0:
        values = combine(values[:-step], values[step:], covered.bit_length())
        covered = covered + step
    return values


def _find_anchor_changes(
    data: np.ndarray, is_text_start: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and anchors of the passages in a segment.

    In periodic text, the minimum n-gram leaves the window while an equal one remains. The run is split the first
    time this happens, so an anchor whose windows may equal each other always has two passages.
    """
    hashes = _rolling_reduce(
        data.astype(np.uint64),
        ngram_size,
        lambda left, right, level: left * _MULTIPLIERS[level] + right,
    )
    hashes = (hashes * HASH_MULTIPLIER).view(np.int64)
    anchors = _rolling_reduce(
        hashes, window - ngram_size + 1, lambda left, right, _: np.minimum(left, right)
    )
    changed = (
        np.append(True, anchors[1:] != anchors[:-1]) | is_text_start[: len(anchors)]
    )
    candidates = np.flatnonzero(
        changed | np.append(False, anchors[:-1] == hashes[: len(anchors) - 1])
    )
    starts = candidates[changed[candidates] | np.roll(changed[candidates], 1)]
    return starts, anchors[starts]


def locate_passages(
    texts: pa.Array, window: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, length and anchor of each passage.

    Every window belongs to exactly one passage, and a passage contains at most `window` windows.
    """
    data, offsets = pack_texts(texts)
    is_text_start = np.zeros(len(data) + 1, bool)
    boundaries = [np.zeros((2, 0), np.int64)]
    is_text_start[offsets] = True
    for pos in range(0, len(data) - window + 1, _SEGMENT_BYTES):
        starts, anchors = _find_anchor_changes(
            data[pos : pos + _SEGMENT_BYTES + window - 1],
            is_text_start[pos:],
            window,
            ngram_size,
        )
        boundaries.append(np.stack([pos + starts, anchors]))
    starts, anchors = np.hstack(boundaries)
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data))[: len(starts)], offsets[rows + 1] - window + 1
    )
    run_idx, split_idx = expand_row_indices(
        np.maximum(stops - starts + window - 1, 0) // window
    )
    starts = starts[run_idx] + split_idx * window
    lengths = np.minimum(stops[run_idx] - starts, window) + window - 1
    return (
        rows[run_idx],
        (starts - offsets[rows[run_idx]]).astype(np.int32),
        lengths.astype(np.int32),
        anchors[run_idx],
    )


def _extract_passages(
    chunk: pa.RecordBatch, rows, starts, lengths, anchors
) -> pa.RecordBatch:
    """Slice passages from a chunk's texts. The chunk's `start` column is each text's offset in its document."""
    data, offsets = pack_texts(chunk["text"])
    raw_bytes = data.tobytes()
    texts = [
        raw_bytes[pos : pos + length]
        for pos, length in zip((offsets[rows] + starts).tolist(), lengths.tolist())
    ]
    location_cols = {
        "doc_id": chunk["doc_id"].take(rows),
        "start": chunk["start"].to_numpy()[rows] + starts,
    }
    return pa.record_batch(
        location_cols | {"anchor": anchors, "text": pa.array(texts, pa.binary())}
    )


def _frequent_anchors(passages: DataFrame, threshold: int) -> DataFrame:
    return (
        passages.groupBy("anchor")
        .count()
        .filter(col("count") > threshold)
        .select("anchor")
    )


def _with_shared_anchor(passages: DataFrame) -> DataFrame:
    return passages.join(
        _frequent_anchors(passages, 1).hint("rebalance"), "anchor", "semi"
    )


def _shared_passages(texts: DataFrame, window: int, ngram_size: int) -> DataFrame:
    """Materialize the passages whose anchor occurs more than once."""

    def locate_in_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, starts, lengths, anchors = locate_passages(
            chunk["text"], window, ngram_size
        )
        doc_ids = chunk["doc_id"].take(rows)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "length": lengths, "anchor": anchors}
        )

    def extract_from_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, _ = expand_row_indices(pc.list_value_length(chunk["places"]).to_numpy())
        yield _extract_passages(
            chunk,
            rows,
            *(field.to_numpy() for field in chunk["places"].flatten().flatten()),
        )

    locations = materialize_with_cleanup(
        map_text_chunks(texts, locate_in_chunk, _LOCATIONS_SCHEMA)
    )
    sorted_locations = sort_array(collect_list(struct("start", "length", "anchor")))
    shared_locations = materialize_with_cleanup(
        _with_shared_anchor(locations)
        .groupBy("doc_id")
        .agg(sorted_locations.alias("places"))
    )
    release_checkpoints(locations)
    passages = materialize_with_cleanup(
        map_text_chunks(
            texts.join(shared_locations, "doc_id").withColumn("start", lit(0)),
            extract_from_chunk,
            _PASSAGES_SCHEMA,
        )
    )
    release_checkpoints(shared_locations)
    return passages


def _find_block_repeats(block: pa.Table, window: int) -> pa.Table:
    """Find repeated spans of at least `window` bytes in a block. Identical passages share one index entry."""
    encoded = block["text"].combine_chunks().dictionary_encode()
    entries, (data, offsets) = encoded.indices.to_numpy(), pack_texts(
        encoded.dictionary
    )
    match_lengths = RunIndex(data, offsets).matching_statistics()
    duplicates = np.flatnonzero(np.bincount(entries) > 1)
    match_lengths[offsets[duplicates]] = np.diff(offsets)[duplicates]
    match_starts = np.flatnonzero(match_lengths >= window)
    starts, ends, span_entries = merge_spans(
        match_starts,
        match_starts + match_lengths[match_starts],
        np.searchsorted(offsets, match_starts, "right") - 1,
    )
    span_counts = np.bincount(span_entries, minlength=len(offsets))
    rows, idx_in_row = expand_row_indices(span_counts[entries])
    span_idx = counts_to_offsets(span_counts)[entries[rows]] + idx_in_row
    shift = block["start"].to_numpy()[rows] - offsets[entries[rows]]
    start, end = (
        (bounds[span_idx] + shift).astype(np.int32) for bounds in (starts, ends)
    )
    return pa.table({"doc_id": block["doc_id"].take(rows), "start": start, "end": end})


def _split_skewed_passages(
    skewed: DataFrame, window: int, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate skewed passages and split them again with longer n-grams.

    Returns the spans of exact duplicates and the new passages that share an anchor, both materialized.
    """

    def resplit_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield _extract_passages(
            chunk, *locate_passages(chunk["text"], window, ngram_size)
        )

    first_occurrence = F.min(struct("doc_id", "start")).alias("first")
    distinct = materialize_with_cleanup(
        skewed.groupBy("text").agg(first_occurrence, count("*").alias("copies"))
    )
    duplicates = skewed.join(distinct.filter(col("copies") > 1), "text", "semi")
    duplicate_spans = materialize_with_cleanup(
        duplicates.select(
            "doc_id", "start", (col("start") + F.length("text")).alias("end")
        )
    )
    subpassages = materialize_with_cleanup(
        map_text_chunks(
            distinct.select("first.*", "text"),
            resplit_chunk,
            _PASSAGES_SCHEMA,
            chunk_bytes=1 << 16,
        )
    )
    shared = materialize_with_cleanup(_with_shared_anchor(subpassages))
    release_checkpoints(distinct, subpassages)
    return duplicate_spans, shared


def _find_repeat_spans(
    texts: DataFrame, window: int, block_passages: int, crowd: int
) -> DataFrame:
    """Return (doc_id, start, end) spans whose union covers exactly the repeated windows."""

    def find_spans_by_block(candidates: DataFrame, max_passages: int) -> DataFrame:
        block_id = pmod(
            xxhash64("anchor"), lit(num_partitions_for(max_passages, block_passages))
        )
        blocks = repartition_and_group(
            candidates.withColumn("block", block_id), "block"
        )
        return materialize_with_cleanup(
            blocks.applyInArrow(
                lambda block: _find_block_repeats(block, window), _REPEAT_SPANS_SCHEMA
            )
        )

    passages = _shared_passages(texts, window, -(-window // 6))
    span_dfs = []
    # After the last split each passage is a single window, so any remaining skew comes from exact duplicates.
    for ngram_size in (window - window // 8, window, window):
        skewed_anchors, metrics = materialize_with_metrics(
            _frequent_anchors(passages, crowd)
        )
        if not metrics["rows"]:
            break
        span_dfs.append(
            find_spans_by_block(
                passages.join(skewed_anchors, "anchor", "anti"), passages.count()
            )
        )
        skewed = materialize_with_cleanup(
            passages.join(skewed_anchors, "anchor", "semi")
        )
        release_checkpoints(passages, skewed_anchors)
        duplicate_spans, passages = _split_skewed_passages(skewed, window, ngram_size)
        span_dfs.append(duplicate_spans)
        release_checkpoints(skewed)
    span_dfs.append(find_spans_by_block(passages, passages.count()))
    release_checkpoints(passages, skewed_anchors)
    return union_all(span_dfs)


def _remove_repeat_spans(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = pack_texts(chunk["text"])
    rows, _ = expand_row_indices(
        pc.list_value_length(chunk["marks"]).fill_null(0).to_numpy()
    )
    starts, ends = (
        offsets[rows] + field.to_numpy() for field in chunk["marks"].flatten().flatten()
    )
    starts, ends, rows = merge_spans(starts, ends, rows)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_counts = np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer((offsets - counts_to_offsets(removed_counts)).astype(np.int32)),
        pa.py_buffer(retained_bytes),
    ]
    spans = to_struct_array(
        start=(starts - offsets[rows]).astype(np.int32),
        end=(ends - offsets[rows]).astype(np.int32),
    )
    yield pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(spans, np.bincount(rows, minlength=len(chunk))),
            "kept": pa.Array.from_buffers(pa.binary(), len(chunk), buffers),
        }
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, block_passages: int = 2048, crowd: int = 1024
) -> DataFrame:
    """Remove repeated substrings from each document's UTF-8 `text`.

    Returns one row per doc_id with `n_bytes`, the maximal `removed` byte spans, and the `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` that also starts at another position, in the same
    document or another; all occurrences are removed. A span boundary may fall inside a character, so `kept` is
    binary. Each index holds about `block_passages` passages shorter than 2 * min_bytes, and an anchor with more
    than `crowd` passages is treated as skewed and split first. Neither setting affects the result.

    Null text is treated as empty. Rows with a null doc_id are dropped, and the rest are deduplicated by doc_id.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = select_deduplicated(docs, "doc_id", "text").withColumn(
        "text", col("text").cast("binary")
    )
    repeat_spans = _find_repeat_spans(texts, min_bytes, block_passages, crowd)
    spans_by_doc = repeat_spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("marks")
    )
    return map_text_chunks(
        texts.join(spans_by_doc, "doc_id", "left"), _remove_repeat_spans, _RESULT_SCHEMA
    )

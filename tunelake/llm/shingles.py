"""Count each document's word shingles and find those it shares with other documents.

Only shared shingles can contribute to an intersection, and in most corpora they are rare. Finding them takes one
shuffle of all shingle hashes, packed into binary records at about nine bytes per hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, octet_length, pmod, xxhash64

from tunelake.llm.arrays import (
    NOT_SPACE,
    HASH_MULTIPLIER,
    TokenizedTexts,
    iter_chunk_slices,
    lookup_sorted,
    to_list_array,
    pack_texts,
    run_starts,
    runs,
    mix64,
)
from tunelake.llm.frames import (
    BroadcastModel,
    map_text_chunks,
    num_partitions_for,
    repartition_and_group,
    materialize_with_cleanup,
)
from tunelake.session import release_checkpoints

# Bytes of input text per comparison bucket, and per chunk whose shingles are packed together.
_BUCKET_BYTES, _PARCEL_BYTES = 8 << 20, 4 << 20
# Very common shingles would skew their bucket, so up to this many are found by sampling and bypass token bucketing.
_COMMON_SHINGLES = 200_000
_SCOUTED_SHARE, _SCOUTED_TIMES = 64, 4

_PACKED_BUCKETS_SCHEMA = (
    "bucket long, content string, owners binary, counts binary, values binary"
)


def shingle_tokens(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each text's distinct shingles.

    A text with at least one but fewer than `size` words produces a single shingle.
    """
    tokens_by_row = []
    for chunk_slice in iter_chunk_slices(texts):
        words = TokenizedTexts(texts[chunk_slice], NOT_SPACE)
        # Zero padding between texts completes the shingle of a short text.
        padded = np.zeros(len(words.starts) + size * (len(words.counts) + 1), np.uint64)
        rows = np.repeat(np.arange(len(words.counts)), words.counts)
        padded[np.arange(len(rows)) + size * rows] = words.hashes()
        rolling_hashes = np.zeros(len(padded) - size, np.uint64)
        for offset in range(size):
            rolling_hashes = (
                rolling_hashes * HASH_MULTIPLIER
                + padded[offset : offset + len(rolling_hashes)]
            )
        tokens = mix64(rolling_hashes).view(np.int64)
        for row, (start, count) in enumerate(
            zip(words.offsets.tolist(), words.counts.tolist())
        ):
            row_tokens = np.sort(
                tokens[start + size * row :][: max(count - size + 1, min(count, 1))]
            )
            tokens_by_row.append(row_tokens[run_starts(row_tokens)])
    return np.repeat(
        np.arange(len(tokens_by_row)), [len(row_tokens) for row_tokens in tokens_by_row]
    ), np.concatenate(tokens_by_row)


def _common_tokens(texts: DataFrame, size: int) -> np.ndarray:
    """Return sorted tokens that occur in several sampled documents. They reduce skew and never affect the result."""

    def tokenise(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"token": shingle_tokens(chunk["text"], size)[1]})

    sampled = texts.filter(pmod(xxhash64("doc_id"), lit(_SCOUTED_SHARE)) == 0)
    counts = map_text_chunks(sampled, tokenise, "token long").groupBy("token").count()
    common = (
        counts.filter(col("count") >= _SCOUTED_TIMES)
        .orderBy(desc("count"), "token")
        .limit(_COMMON_SHINGLES)
    )
    return np.sort(common.toArrow()["token"].to_numpy())


def _to_binary_slices(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a numeric array at `starts` and return each slice's raw bytes as one binary value."""
    offsets = pa.array(np.append(starts, len(values)) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def _pack_buckets(
    content: str, buckets: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack one record per bucket, containing its document IDs, the value count per document, and the values."""
    sorted_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    order = sorted_keys & 0xFFFFFFFF
    bucket_starts = run_starts(sorted_keys >> 32)
    owners = owners[order]
    is_group_start = np.zeros(len(order), bool)
    is_group_start[bucket_starts] = is_group_start[run_starts(owners)] = True
    group_starts = np.flatnonzero(is_group_start)
    owner_offsets = np.searchsorted(group_starts, bucket_starts)
    return pa.record_batch(
        {
            "bucket": sorted_keys[bucket_starts] >> 32,
            "content": pa.repeat(content, len(bucket_starts)),
            "owners": _to_binary_slices(owners[group_starts], owner_offsets),
            "counts": _to_binary_slices(
                np.diff(group_starts, append=len(order)).astype(np.int32), owner_offsets
            ),
            "values": _to_binary_slices(values[order], bucket_starts),
        }
    )


def _unpack_buckets(packed: pa.Table, content: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the document IDs and values from the records of the given `content` type."""
    mask = pc.equal(packed["content"], content)

    def decode_column(name: str, dtype: type) -> np.ndarray:
        return pack_texts(packed[name].filter(mask).combine_chunks())[0].view(dtype)

    return np.repeat(
        decode_column("owners", np.int64), decode_column("counts", np.int32)
    ), decode_column("values", np.int64)


def _assemble_document_rows(packed: pa.Table) -> pa.Table:
    """Build one output row for each document assigned to a bucket."""
    (doc_ids, sizes), (owners, tokens) = _unpack_buckets(
        packed, "sizes"
    ), _unpack_buckets(packed, "shared")
    id_order = np.argsort(doc_ids)
    rows = np.searchsorted(doc_ids[id_order], owners)
    token_order = np.argsort(tokens)
    order = token_order[
        np.sort(rows[token_order] << 32 | np.arange(len(rows))) & 0xFFFFFFFF
    ]
    shared_tokens = to_list_array(
        tokens[order], np.bincount(rows, minlength=len(doc_ids))
    )
    return pa.table(
        {
            "doc_id": doc_ids[id_order],
            "n_shingles": sizes[id_order],
            "tokens": shared_tokens,
        }
    )


def shared_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Materialize each document's `n_shingles` and the sorted `tokens` it shares with other documents.

    Expects (doc_id, text) rows with unique IDs. Tokens are first bucketed by their hash, and those that occur
    more than once are then rebucketed by document ID.
    """
    num_buckets = num_partitions_for(
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0],
        _BUCKET_BYTES,
    )
    common_tokens = BroadcastModel(texts.sparkSession, _common_tokens(texts, size))

    def pack_by_doc_id(
        content: str, owners: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        return _pack_buckets(
            content,
            mix64(owners.view(np.uint64)).view(np.int64) % num_buckets,
            owners,
            values,
        )

    def bucket_shingles(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_ids, (rows, tokens) = chunk["doc_id"].to_numpy(), shingle_tokens(
            chunk["text"], size
        )
        _, is_common = lookup_sorted(common_tokens.load(), tokens)
        yield pack_by_doc_id(
            "sizes", doc_ids, np.bincount(rows, minlength=len(doc_ids))
        )
        yield pack_by_doc_id("shared", doc_ids[rows[is_common]], tokens[is_common])
        yield _pack_buckets(
            "unknown",
            tokens[~is_common] % num_buckets,
            doc_ids[rows[~is_common]],
            tokens[~is_common],
        )

    def filter_shared(packed: pa.Table) -> pa.Table:
        owners, tokens = _unpack_buckets(packed, "unknown")
        order = np.argsort(tokens)
        _, counts = runs(tokens[order])
        shared_idx = np.sort(order[np.repeat(counts > 1, counts)])
        passthrough = packed.filter(pc.not_equal(packed["content"], "unknown"))
        return pa.concat_tables(
            [
                passthrough,
                pa.table(
                    pack_by_doc_id("shared", owners[shared_idx], tokens[shared_idx])
                ),
            ]
        )

    bucketed = map_text_chunks(
        texts, bucket_shingles, _PACKED_BUCKETS_SCHEMA, chunk_bytes=_PARCEL_BYTES
    )
    # Materialize here to free the large first shuffle before the second one is written.
    doc_buckets = materialize_with_cleanup(
        repartition_and_group(bucketed, "bucket").applyInArrow(
            filter_shared, _PACKED_BUCKETS_SCHEMA
        )
    )
    shingle_sets = materialize_with_cleanup(
        doc_buckets.groupBy("bucket").applyInArrow(
            _assemble_document_rows, "doc_id long, n_shingles long, tokens array<long>"
        )
    )
    release_checkpoints(doc_buckets)
    return shingle_sets

"""Clustering and top-k search on a single size-bounded block of tracks within a Spark task."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tunelake.recommender.geometry import (
    TIE_TOLERANCE,
    Clusters,
    Scorer,
    iter_row_slices,
    to_list_array,
    to_matrix,
    to_vectors,
    normalize_rows,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "centre array<double>, track_ids array<string>, points array<double>"
# Number of queries whose candidate matches are buffered in memory at once.
QUERY_BATCH_SIZE = 1024

# Parallel arrays of query indices, item indices and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
# Parallel arrays of query indices and item indices.
Pairs = tuple[np.ndarray, np.ndarray]


def cluster_into_cells(
    tracks: pa.Table, scorer: Scorer, iterations: int = 6
) -> dict[str, pa.Array]:
    """Cluster a block of (track_id, vector) rows into k-means cells and return columns matching CELL_SCHEMA."""
    sorted_tracks = tracks.sort_by("track_id")
    points = scorer.points(sorted_tracks)
    bands = np.zeros(len(sorted_tracks))
    centres = normalize_rows(points[:: 2 * math.isqrt(len(points))])
    for iteration in range(iterations + 1):
        nonempty, labels = np.unique(
            Clusters(centres, bands[: len(centres)]).nearest(points, bands),
            return_inverse=True,
        )
        order = np.argsort(labels, kind="stable")
        sizes = np.bincount(labels)
        means = (
            np.add.reduceat(normalize_rows(points[order]), np.cumsum(sizes) - sizes)
            / sizes[:, None]
        )
        centres = means if iteration < iterations else centres[nonempty]
    return {
        "centre": to_vectors(centres),
        "track_ids": to_list_array(
            sorted_tracks["track_id"].combine_chunks().take(order), sizes
        ),
        "points": to_list_array(points[order].ravel(), sizes * scorer.width),
    }


def kth_best_scores(
    queries: np.ndarray, k_values: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Return each query's k-th largest dot product, or -inf if there are fewer than k items."""
    kth_scores = np.full(len(queries), -np.inf)
    for k in np.unique(k_values[k_values <= len(items)]):
        query_idx = np.flatnonzero(k_values == k)
        for rows in iter_row_slices(len(query_idx), len(items)):
            kth_scores[query_idx[rows]] = np.partition(
                queries[query_idx[rows]] @ items.T, -k, axis=1
            )[:, -k]
    return kth_scores


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale scores by 1e9 and round to whole numbers so that ties compare equal."""
    return np.floor(scores * 1e9 + 0.5)


def merge_top_k(partial_matches: list[Matches], k_values: np.ndarray) -> Matches:
    """Return each query's top k matches, sorted by query and descending score. Ties go to the lower item index."""
    query_idx, item_idx, scores = (
        np.concatenate(column) for column in zip(*partial_matches)
    )
    order = np.lexsort((item_idx, -quantize_scores(scores), query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k_idx = order[ranks < k_values[query_idx[order]]]
    return query_idx[top_k_idx], item_idx[top_k_idx], scores[top_k_idx]


def get_cutoff_scores(top_matches: Matches, k_values: np.ndarray) -> np.ndarray:
    """Return each query's k-th score from a `merge_top_k` result, or -inf if it has fewer than k matches."""
    query_idx, _, scores = top_matches
    counts = np.bincount(query_idx, minlength=len(k_values))
    cutoffs = np.full(len(k_values), -np.inf)
    cutoffs[counts == k_values] = scores[np.cumsum(counts)[counts == k_values] - 1]
    return cutoffs


def select_top_matches(
    scores: np.ndarray, k_values: np.ndarray, thresholds: np.ndarray, excluded: Pairs
) -> Matches:
    """Select at least the top k matches per row among those that meet its threshold and are not in `excluded`.

    When many scores tie, as they all do for a zero vector, only the lowest column indices are kept.
    """
    scores[excluded], max_k = -np.inf, k_values.max()
    mask = scores >= thresholds[:, None] - TIE_TOLERANCE
    mask[excluded] = False
    if np.count_nonzero(mask) > 2 * max_k * len(scores):
        mask &= (
            scores
            >= np.partition(scores, -max_k, axis=1)[:, -max_k, None] - TIE_TOLERANCE
        )
        if np.count_nonzero(mask) > 2 * max_k * len(scores):
            quantized = quantize_scores(scores)
            cutoffs = np.partition(quantized, -max_k, axis=1)[:, [-max_k]]
            tied = mask & (quantized == cutoffs)
            mask &= (quantized > cutoffs) | (
                tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_k)
            )
    query_idx, item_idx = np.divmod(np.flatnonzero(mask), scores.shape[1])
    return query_idx, item_idx, scores[query_idx, item_idx]


class IndexBlock:
    """Search index over a block's stored cells. Each query scans only the cells that could contain a match."""

    def __init__(self, cells: pa.Table, scorer: Scorer):
        ids = pc.list_flatten(cells["track_ids"])
        labels = pc.list_parent_indices(cells["track_ids"].combine_chunks())
        # Sort by track ID so that breaking ties by item index favours the smaller ID.
        order = np.asarray(pc.sort_indices(ids))
        self._scorer = scorer
        self._ids = ids.take(order).combine_chunks()
        labels = np.asarray(labels)[order]
        self._points = to_matrix(cells["points"], scorer.width)[order]
        centres = to_matrix(cells["centre"], scorer.width)
        self._cells = Clusters(centres, np.zeros(len(cells))).holding(
            self._points, labels
        )
        self._members = np.split(
            np.argsort(labels, kind="stable"), np.cumsum(self._cells.size)[:-1]
        )
        self._cell_of = labels

    def _first_floors(self, queries: np.ndarray, k_values: np.ndarray) -> np.ndarray:
        """Compute a lower bound on each query's k-th best score from the cells near its highest-priority cell."""
        thresholds = np.empty(len(queries))
        best_cells = self._cells.promise(queries).argmax(axis=1)
        for best_cell in np.unique(best_cells):
            rows = best_cells == best_cell
            probe_order = np.argsort(
                -self._cells.promise(self._cells.centre[[best_cell]])[0]
            )
            num_probes = max(
                3,
                1
                + np.searchsorted(
                    np.cumsum(self._cells.size[probe_order]), 4 * k_values[rows].max()
                ),
            )
            candidate_idx = np.concatenate(
                [self._members[cell] for cell in probe_order[:num_probes]]
            )
            thresholds[rows] = kth_best_scores(
                queries[rows], k_values[rows], self._points[candidate_idx]
            )
        return thresholds

    def _contenders(
        self,
        queries: np.ndarray,
        k_values: np.ndarray,
        thresholds: np.ndarray,
        excluded: Pairs,
    ) -> Iterator[Matches]:
        """Yield each cell's matches that meet `thresholds`, which the caller may raise in place between yields."""
        probe_mask = self._cells.worth_visiting(queries, thresholds)
        excluded_item_cells = self._cell_of[excluded[1]]
        for cell in np.flatnonzero(probe_mask.any(axis=0)):
            cell_query_idx = np.flatnonzero(probe_mask[:, cell])
            members = self._members[cell]
            excluded_queries, excluded_items = (
                column[excluded_item_cells == cell] for column in excluded
            )
            for rows in iter_row_slices(len(cell_query_idx), len(members)):
                batch_idx = cell_query_idx[rows]
                in_batch = np.isin(excluded_queries, batch_idx)
                batch_excluded = np.searchsorted(
                    batch_idx, excluded_queries[in_batch]
                ), np.searchsorted(members, excluded_items[in_batch])
                scores = queries[batch_idx] @ self._points[members].T
                query_idx, item_idx, top_scores = select_top_matches(
                    scores, k_values[batch_idx], thresholds[batch_idx], batch_excluded
                )
                yield batch_idx[query_idx], members[item_idx], top_scores

    def _skipped(self, query_table: pa.Table) -> Pairs:
        if "skipped" not in query_table.column_names:
            return np.empty(0, int), np.empty(0, int)
        excluded_ids = query_table["skipped"].combine_chunks()
        query_idx = pc.list_parent_indices(excluded_ids)
        item_idx = pc.index_in(excluded_ids.flatten(), self._ids)
        return np.asarray(query_idx.filter(item_idx.is_valid())), np.asarray(
            item_idx.drop_null()
        )

    def _best(self, batch: pa.Table) -> Matches:
        """Return the top k matches for a query batch, pruning candidates and raising thresholds as the buffer fills."""
        buffer = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if not len(self._ids):
            return buffer[0]
        queries = self._scorer.points(batch)
        k_values = batch["k"].to_numpy()
        excluded = self._skipped(batch)
        thresholds = (
            batch["floor"].to_numpy().copy()
            if "floor" in batch.column_names
            else np.full(len(batch), -np.inf)
        )
        unbounded = np.isinf(thresholds)
        padded_k = k_values + np.bincount(excluded[0], minlength=len(batch))
        thresholds[unbounded] = self._first_floors(
            queries[unbounded], padded_k[unbounded]
        )
        for candidates in self._contenders(queries, k_values, thresholds, excluded):
            buffer.append(candidates)
            if sum(len(query_idx) for query_idx, _, _ in buffer) > 3 * k_values.sum():
                buffer = [merge_top_k(buffer, k_values)]
                np.maximum(
                    thresholds, get_cutoff_scores(buffer[0], k_values), out=thresholds
                )
        return merge_top_k(buffer, k_values)

    def search(self, query_table: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray]:
        """Return each query's exact top `k` matches and its k-th score (-inf if it has fewer than k matches).

        The optional `floor` and `skipped` columns give each query's minimum score and the track IDs to exclude.
        """
        match_lists, cutoffs = [], []
        for start in range(0, len(query_table), QUERY_BATCH_SIZE):
            batch = query_table.slice(start, QUERY_BATCH_SIZE)
            query_idx, item_idx, scores = top_matches = self._best(batch)
            matches = pa.StructArray.from_arrays(
                [self._ids.take(item_idx), pa.array(scores)], ["track_id", "similarity"]
            )
            match_lists.append(
                to_list_array(matches, np.bincount(query_idx, minlength=len(batch)))
            )
            cutoffs.append(get_cutoff_scores(top_matches, batch["k"].to_numpy()))
        return pa.chunked_array(match_lists), np.concatenate(cutoffs)

"""Hierarchical navigable small-world (HNSW) graph for inner-product search on one shard (Malkov and Yashunin, 2018).

Queries traverse the graph in lockstep and nodes are inserted in batches, so all operations are vectorized.
"""

from __future__ import annotations

import math

import numpy as np

from tunelake.llm.arrays import expand_row_indices, counts_to_offsets, runs

NO_NODE = -1
_BATCH_SIZE = 256
# A beam entry packs the negated score, node ID and expanded flag into one int64 that sorts best first.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _encode_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31) & 0x7FFFFFFF).astype(np.int64) << 32 | nodes << 1


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, NO_NODE, (entries & 0xFFFFFFFF) >> 1)


def _to_scaled_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale vectors so their float32 inner products neither overflow nor underflow. Ranking is unchanged."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


class HnswGraph:
    """HNSW graph with nodes sorted by descending level and all adjacency lists in one flat array.

    A node has 2 * degree + 1 slots for the bottom layer and `degree` more for each layer above. The last bottom
    slot links all nodes into a ring, so every node stays reachable regardless of pruning.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        neighbours: np.ndarray,
        slots: np.ndarray,
        degree: int,
    ):
        self.neighbours, self.slots = neighbours, slots
        self._points = _to_scaled_float32(vectors, None)
        self._degree = degree
        self._offsets = counts_to_offsets(slots)
        self._levels = (slots - 1) // degree - 2

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the graph from vectors, which must be in random order."""
        num_nodes = len(vectors)
        levels = np.sort(
            np.random.default_rng(num_nodes)
            .exponential(1 / math.log(degree), num_nodes)
            .astype(np.int64)
        )[::-1]
        slots = (levels + 2) * degree + 1
        graph = cls(vectors, np.full(slots.sum(), NO_NODE, np.int32), slots, degree)
        for start in range(0, num_nodes, _BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + _BATCH_SIZE, num_nodes)),
                max(beam_width, 2 * degree),
            )
        graph.neighbours[graph._offsets[:-1] + 2 * degree] = np.roll(
            np.arange(num_nodes), -1
        )
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top `beam_width` nodes found for each query, best first and padded with NO_NODE."""
        points = _to_scaled_float32(queries, 1)
        nearest = np.zeros((len(queries), 1), np.int64)
        for layer in range(self._levels[0], -1, -1):
            nearest = _decode_nodes(
                self._explore(points, nearest, layer, 1 if layer else beam_width)
            )
        return nearest

    def _places(self, nodes: np.ndarray, layer: int, ring: bool = False) -> np.ndarray:
        """Return the flat-array indices of the nodes' neighbour slots in one layer."""
        layer_offset, width = (
            ((layer + 1) * self._degree + 1, self._degree)
            if layer
            else (0, 2 * self._degree + ring)
        )
        return self._offsets[nodes, None] + np.arange(
            layer_offset, layer_offset + width
        )

    def _scored(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        scores = (self._points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(mask, _encode_entries(scores, nodes), _EMPTY_ENTRY)

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> np.ndarray:
        """Run beam search in one layer: each query expands its best unexpanded node until none remain."""
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        unvisited = np.ones((len(queries), len(self._points) + 1), bool)
        unvisited[:, NO_NODE] = False
        rows = np.arange(len(queries))
        frontier = entry_points
        while len(rows):
            candidates = self._scored(
                queries[rows], frontier, unvisited[rows[:, None], frontier]
            )
            unvisited[rows[:, None], frontier] = False
            # The ring edge may duplicate a regular neighbour.
            candidates[(frontier[:, :-1] == frontier[:, -1:]).any(axis=1), -1] = (
                _EMPTY_ENTRY
            )
            merged = np.sort(np.hstack([beams[rows], candidates]), axis=1)[
                :, :beam_width
            ]
            beams[rows] = merged
            best = (merged & 1).argmin(axis=1)
            active = beams[rows, best] & 1 == 0
            rows, best = rows[active], best[active]
            beams[rows, best] |= 1
            frontier = self.neighbours[
                self._places(_decode_nodes(beams[rows, best]), layer, ring=True)
            ].astype(np.int64)
        return beams

    def _insert(self, batch: np.ndarray, beam_width: int) -> None:
        points = self._points[batch]
        entry_points = np.full((len(batch), 1), 0 if batch[0] else NO_NODE)
        for layer in range(self._levels[0], -1, -1):
            new_nodes = batch[self._levels[batch] >= layer]
            entries = self._explore(
                points, entry_points[:, :1], layer, beam_width if len(new_nodes) else 1
            )
            entry_points = _decode_nodes(entries)
            if size := len(new_nodes):
                # Nodes in the same batch are not yet reachable through the graph, so compare them pairwise.
                batch_entries = _encode_entries(
                    points[:size] @ points[:size].T, new_nodes[None, :]
                )
                np.fill_diagonal(batch_entries, _EMPTY_ENTRY)
                nearest = _decode_nodes(
                    np.sort(np.hstack([entries[:size], batch_entries]), axis=1)[
                        :, :beam_width
                    ]
                )
                selected = self._diverse(new_nodes, nearest, self._degree)
                self.neighbours[self._places(new_nodes, layer)[:, : self._degree]] = (
                    selected
                )
                self._link_back(new_nodes, selected, layer)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any better selected candidate come first. The best pruned
        candidates fill the remaining slots.
        """
        candidates = _decode_nodes(
            np.sort(
                self._scored(self._points[nodes], candidates, candidates != NO_NODE),
                axis=1,
            )
        )
        points = self._points.take(candidates, axis=0)
        dominates = points @ points.transpose(0, 2, 1).copy() > (
            points @ self._points[nodes, :, None]
        ).transpose(0, 2, 1)
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )

    def _link_back(self, nodes: np.ndarray, selected: np.ndarray, layer: int) -> None:
        """Add a reverse edge for each new edge, pruning any adjacency list that overflows."""
        sources = nodes[np.nonzero(selected != NO_NODE)[0]]
        targets = selected[selected != NO_NODE]
        is_new = (
            self.neighbours[self._places(targets, layer)] != sources[:, None]
        ).all(axis=1)
        order = np.flatnonzero(is_new)[np.argsort(targets[is_new], kind="stable")]
        targets, incoming_counts = runs(targets[order])
        incoming = np.full((len(targets), incoming_counts.max(initial=0)), NO_NODE)
        incoming[expand_row_indices(incoming_counts)] = sources[order]
        count_order = np.argsort(incoming_counts, kind="stable")
        for start in range(0, len(targets), _BATCH_SIZE):
            rows = count_order[start : start + _BATCH_SIZE]
            slot_idx = self._places(targets[rows], layer)
            candidates = -np.sort(
                -np.hstack(
                    [
                        self.neighbours[slot_idx],
                        incoming[rows, : incoming_counts[rows].max()],
                    ]
                ),
                axis=1,
            )
            capacity = slot_idx.shape[1]
            overflows = candidates[:, capacity] != NO_NODE
            candidates[overflows, :capacity] = self._diverse(
                targets[rows][overflows], candidates[overflows], capacity
            )
            self.neighbours[slot_idx] = candidates[:, :capacity]

"""Vector and matrix utilities, and cluster-level score bounds for pruning similarity search."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of score matrix entries per batch. Computing cluster bounds holds about ten such matrices in memory.
SCORE_BATCH_SIZE = 1 << 17
# Scores equal to nine decimal places are ties, so thresholds must be lowered by this margin.
TIE_TOLERANCE = 2e-9


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(-1, width)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(*matrix.shape))


def true_column_indices(mask: np.ndarray) -> pa.Array:
    """Return the column indices of the true values in each row of a boolean matrix."""
    return to_list_array(np.nonzero(mask)[1].astype(np.int32), mask.sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices small enough to score against `num_columns` vectors in one batch."""
    step = max(1, SCORE_BATCH_SIZE // max(1, num_columns))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


class Scorer(NamedTuple):
    """Vector dimension and similarity metric (cosine or dot product)."""

    width: int
    cosine: bool = True

    def points(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"], self.width)
        return normalize_rows(matrix) if self.cosine else matrix


class Clusters(NamedTuple):
    """Vectors clustered by direction, each assigned to the nearest centre in its band.

    A cluster has `size` members, with unit vectors within `radius` of its centre and norms in [`shortest`, `longest`].
    If set, `low` and `high` define the bounding box of those unit vectors.
    """

    centre: np.ndarray
    band: np.ndarray
    size: np.ndarray | None = None
    radius: np.ndarray | None = None
    shortest: np.ndarray | None = None
    longest: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def nearest(self, points: np.ndarray, bands: np.ndarray) -> np.ndarray:
        unit_vectors = normalize_rows(points)
        labels = np.empty(len(points), np.int32)
        for rows in iter_row_slices(len(points), len(self.centre)):
            similarity = (
                unit_vectors[rows] @ self.centre.T - (self.centre**2).sum(axis=1) / 2
            )
            labels[rows] = np.where(
                bands[rows, None] == self.band, similarity, -np.inf
            ).argmax(axis=1)
        return labels

    def holding(self, points: np.ndarray, labels: np.ndarray) -> Clusters:
        """Return these clusters with sizes, radii and norm ranges computed from the labelled points."""
        norms, (radius, max_norms) = np.linalg.norm(points, axis=1), np.zeros(
            (2, len(self.centre))
        )
        np.maximum.at(
            radius,
            labels,
            np.linalg.norm(normalize_rows(points) - self.centre[labels], axis=1),
        )
        np.maximum.at(max_norms, labels, norms)
        min_norms = max_norms.copy()
        np.minimum.at(min_norms, labels, norms)
        return Clusters(
            self.centre,
            self.band,
            np.bincount(labels, minlength=len(radius)),
            radius,
            min_norms,
            max_norms,
        )

    def promise(self, queries: np.ndarray) -> np.ndarray:
        """Return a search priority per query and cluster. Higher means more likely to contain the top matches."""
        similarity = 1 - squared_distances(normalize_rows(queries), self.centre) / 4
        return np.where(self.size > 0, similarity * self.longest, -np.inf)

    def most_promising(self, queries: np.ndarray, k_values: np.ndarray) -> np.ndarray:
        """Return each query's highest-priority cluster with at least k members, falling back to the largest."""
        large_enough = self.size >= np.minimum(k_values, self.size.max())[:, None]
        return np.where(large_enough, self.promise(queries), -np.inf).argmax(axis=1)

    def _cosines_by_centres(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity between each query and each cluster's members.

        A member's unit vector lies within the cluster radius and on its centre's side of the bisecting hyperplane
        with any other centre in the band, in particular the one nearest to the query.
        """
        sq_dists = squared_distances(unit_vectors, self.centre)
        min_dists = np.sqrt(sq_dists) - self.radius
        for band in np.unique(self.band):
            in_band = self.band == band
            band_sq_dists = sq_dists[:, in_band]
            centres = self.centre[in_band]
            centre_dists = np.sqrt(
                squared_distances(centres[band_sq_dists.argmin(axis=1)], centres)
            )
            plane_dists = (band_sq_dists - band_sq_dists.min(axis=1, keepdims=True)) / (
                2 * centre_dists + 1e-6
            )
            min_dists[:, in_band] = np.maximum(min_dists[:, in_band], plane_dists)
        return 1 - min_dists**2 / 2

    def _cosines_by_boxes(
        self, unit_vectors: np.ndarray, required_cosines: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on cosine similarity from each cluster's bounding box.

        Since |x| <= 1, q.x <= q.x + w (1 - |x|^2) / 2 for any w > 0. The right-hand side can be maximised over the
        box one component at a time, and prunes best when w is the cosine required to meet the threshold.
        """
        weight = np.clip(required_cosines, 0.05, 1)
        bound = weight / 2
        for component, low, high in zip(
            unit_vectors.T[:, :, None], self.low.T, self.high.T
        ):
            optimal_x = np.clip(component / weight, low, high)
            bound += optimal_x * (component - weight * optimal_x / 2)
        return bound

    def worth_visiting(
        self, queries: np.ndarray, thresholds: np.ndarray, max_probes: int | None = None
    ) -> np.ndarray:
        """Return a mask of clusters that could meet each query's threshold, keeping the top `max_probes` if set."""
        unit_vectors = normalize_rows(queries)
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        cosine_bounds = self._cosines_by_centres(unit_vectors)
        if self.low is not None:
            required_cosines = thresholds[:, None] / np.maximum(
                norms * self.longest, 1e-100
            )
            cosine_bounds = np.minimum(
                cosine_bounds, self._cosines_by_boxes(unit_vectors, required_cosines)
            )
        cosine_bounds += 1e-6
        score_bounds = (
            norms
            * cosine_bounds
            * np.where(cosine_bounds > 0, self.longest, self.shortest)
        )
        probe_mask = (self.size > 0) & (
            score_bounds >= thresholds[:, None] - TIE_TOLERANCE
        )
        if max_probes:
            probe_mask &= (
                np.argsort(
                    np.argsort(np.where(probe_mask, -self.promise(queries), np.inf))
                )
                < max_probes
            )
        return probe_mask

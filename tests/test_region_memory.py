"""Tests that peak memory for comparing a batch of vectors with regions does not grow with the region count."""

import tracemalloc

import numpy as np
import pytest

from tunelake.recommender.geometry import Clusters, iter_row_slices, normalize_rows

POINTS = np.random.default_rng(5).normal(size=(10_000, 20))
BANDS = np.zeros(len(POINTS))


def place_tracks(regions):
    return regions.nearest(POINTS, BANDS)


def plan_visits(regions):
    for row_slice in iter_row_slices(len(POINTS), len(regions.size)):
        regions.worth_visiting(POINTS[row_slice], np.ones(len(POINTS[row_slice])))


def measure_peak_memory(step, num_regions):
    centroids = Clusters(normalize_rows(POINTS[:num_regions]), BANDS[:num_regions])
    regions = centroids.holding(POINTS, place_tracks(centroids))
    tracemalloc.start()
    try:
        step(regions)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("step", [place_tracks, plan_visits])
def test_peak_memory_does_not_grow_with_region_count(step):
    assert measure_peak_memory(step, 300) < 1.2 * measure_peak_memory(step, 30)

"""Batch top-k similarity search over a two-level index of track vectors.

Tracks are banded by L2 norm and clustered by direction into regions, with centroids fitted in Spark on all rows.
Each region is split into blocks of bounded size, and each block into small cells. Only region statistics are
collected to the driver; there are about sqrt(tracks) / 8 regions, which is 8 MB for a hundred billion tracks.

A query DataFrame has a `vector`, a result count `k` and key columns. A search returns those columns without the
vector, plus `track_id` and `similarity`. Results are unranked and may exceed `k` rows per query; an exact search
always includes the top `k`, with ties broken by the smaller ID.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tunelake.functions.scalars import sum_of, sum_or_zero
from tunelake.functions.vectors import l2_norm, vector_max, vector_sum
from tunelake.operators.joins import in_bounded_tasks, join_dimension
from tunelake.operators.ranking import top_n_per_group
from tunelake.recommender.blocks import CELL_SCHEMA, IndexBlock, cluster_into_cells
from tunelake.recommender.geometry import (
    Clusters,
    Scorer,
    iter_row_slices,
    to_matrix,
    to_vectors,
    true_column_indices,
    normalize_rows,
)
from tunelake.session import (
    materialize,
    materialize_with_count,
    materialize_measured,
    release_checkpoints,
    create_small_df,
)
from tunelake.sources.folders import read_json, write_json

log = logging.getLogger(__name__)

# Target number of tracks, and of queries, per cogroup.
BLOCK_ROWS = 20_000
# Target total of requested matches and excluded tracks across the queries in one salt bucket.
ENTRIES_PER_SALT_BUCKET = 500_000
# Target region size, as a multiple of the square root of the track count.
REGION_SCALE = 8
KMEANS_ITERATIONS = 2

_INDEX_SCHEMA = f"region int, part int, {CELL_SCHEMA}"
_MATCH_SCHEMA = "track_id string, similarity double"
_MATCH_LIST_SCHEMA = f"matches array<struct<{_MATCH_SCHEMA}>>"


def _extend_schema(queries: DataFrame, extra_ddl: str, *drop_cols: str) -> StructType:
    base_fields = [field for field in queries.schema if field.name not in drop_cols]
    return StructType(base_fields + StructType.fromDDL(extra_ddl).fields).toNullable()


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _estimate_region_loads(
    probes: DataFrame, exclusions: DataFrame | None
) -> DataFrame:
    """Return each probed region's query count (`visitors`) and upper bound on matches plus exclusions (`entries`)."""
    loads = probes.select("region", lit(1).alias("visitors"), col("k").alias("entries"))
    if exclusions is not None:
        loads = loads.union(exclusions.select("region", lit(0), F.size("skipped")))
    totals = loads.groupBy("region").agg(
        *(F.sum(name).alias(name) for name in ("visitors", "entries"))
    )
    return totals.filter(col("visitors") > 0)


def _limit_duplicate_vectors(tracks: DataFrame, largest_k: int | None) -> DataFrame:
    if largest_k is None:
        return tracks
    # Put the hash first in the partition key because it sorts much faster than the vector.
    hashed = tracks.withColumn("hash", xxhash64("vector"))
    return top_n_per_group(hashed, ["hash", "vector"], ["track_id"], largest_k).select(
        *tracks.columns
    )


def _compute_norm_bands(
    tracks: DataFrame, dim: int, region_rows: float
) -> tuple[Column, list[int]]:
    """Return the band expression and band sizes. Band 0 has the largest norms; each band doubles the running count."""
    norm_bucket = floor(4 * log2(greatest(l2_norm("vector", dim), lit(1e-300))))
    sizes, edges = [0], []
    for bucket, count in sorted(
        tracks.groupBy(norm_bucket).count().collect(), reverse=True
    ):
        if sizes[-1] >= max(region_rows / 2, sum(sizes[:-1])):
            sizes.append(0)
            edges.append(bucket)
        sizes[-1] += count
    return sum_of((norm_bucket <= edge).cast("int") for edge in edges), sizes


def _compute_region_stats(
    tracks: DataFrame, regions: Clusters, scorer: Scorer
) -> tuple[Clusters, np.ndarray]:
    """Assign tracks to the nearest centroid and return per-region statistics and unit vector sums, in one pass."""

    def compute_partial_stats(batches):
        for batch in batches:
            points = scorer.points(batch)
            region, directions = regions.nearest(
                points, np.asarray(batch["band"])
            ), normalize_rows(points)
            distances, norms = (
                np.linalg.norm(rows, axis=1)
                for rows in (directions - regions.centre[region], points)
            )
            order = np.argsort(region, kind="stable")
            ids, starts, sizes = np.unique(
                region[order], return_index=True, return_counts=True
            )
            # Negate values so that a single max aggregation also computes the minima.
            extremes = np.column_stack(
                [distances, -norms, norms, -directions, directions]
            )[order]
            sums = np.add.reduceat(directions[order], starts)
            maxima = np.maximum.reduceat(extremes, starts)
            yield pa.record_batch(
                {
                    "region": ids,
                    "size": sizes,
                    "sums": to_vectors(sums),
                    "peaks": to_vectors(maxima),
                }
            )

    num_regions, dim = regions.centre.shape
    partial = tracks.mapInArrow(
        compute_partial_stats,
        "region int, size bigint, sums array<double>, peaks array<double>",
    )
    merged = partial.groupBy("region").agg(
        F.sum("size"), vector_sum("sums", dim), vector_max("peaks", 3 + 2 * dim)
    )
    ids, *stats = merged.toArrow().columns
    sizes = np.zeros(num_regions)
    sums = np.zeros((num_regions, dim))
    maxima = np.zeros((num_regions, 3 + 2 * dim))
    sizes[ids] = stats[0]
    sums[ids], maxima[ids] = to_matrix(stats[1], dim), to_matrix(
        stats[2], maxima.shape[1]
    )
    (radius, neg_min_norm, max_norm), (neg_low, high) = maxima[:, :3].T, np.hsplit(
        maxima[:, 3:], 2
    )
    return (
        Clusters(
            regions.centre,
            regions.band,
            sizes,
            radius,
            -neg_min_norm,
            max_norm,
            -neg_low,
            high,
        ),
        sums,
    )


def _fit_regions(
    tracks: DataFrame, regions_per_band: list[int], scorer: Scorer
) -> Clusters:
    """Run k-means (Lloyd's algorithm) on the unit vectors within each band, seeding each region with one track."""
    slot = pmod(xxhash64("track_id"), lit(regions_per_band)[col("band")]).alias("slot")
    seeds = (
        tracks.groupBy("band", slot)
        .agg(min_by("vector", "track_id").alias("vector"))
        .toArrow()
    )
    seeds = seeds.sort_by([("band", "ascending"), ("slot", "ascending")])
    initial_regions = Clusters(
        normalize_rows(scorer.points(seeds)), seeds["band"].to_numpy()
    )
    regions, sums = _compute_region_stats(tracks, initial_regions, scorer)
    for _ in range(KMEANS_ITERATIONS):
        non_empty = regions.size > 0
        updated_regions = Clusters(
            sums[non_empty] / regions.size[non_empty, None], regions.band[non_empty]
        )
        regions, sums = _compute_region_stats(tracks, updated_regions, scorer)
    return regions


@dataclass(frozen=True)
class TrackIndex:
    """A persisted vector index: a table of cells and the statistics of their regions."""

    cells: DataFrame
    regions: Clusters
    scorer: Scorer
    block_rows: int

    @classmethod
    def build(
        cls,
        tracks: DataFrame,
        path: str,
        scorer: Scorer,
        largest_k: int | None = None,
        block_rows: int = BLOCK_ROWS,
    ) -> TrackIndex:
        """Build an index of (track_id, vector) rows in a new directory.

        Among tracks with identical vectors, only the first `largest_k` IDs can ever match. The rest
        are dropped, so a large group of duplicates costs no more than a small one.
        """
        staged, count = materialize_with_count(
            _limit_duplicate_vectors(tracks.select("track_id", "vector"), largest_k)
        )
        region_rows = REGION_SCALE * math.sqrt(count + 1)
        band, sizes = (
            (lit(0), [count])
            if scorer.cosine
            else _compute_norm_bands(staged, scorer.width, region_rows)
        )
        banded = staged.withColumns(
            {"band": band, "part": F.abs(F.hash("track_id") % (1 << 30))}
        )
        regions = _fit_regions(
            banded, [1 + int(size / region_rows) for size in sizes], scorer
        )
        blocks_per_region = np.ceil(regions.size / block_rows).astype(np.int32)

        def assign_blocks(batches):
            for batch in batches:
                region = regions.nearest(
                    scorer.points(batch), np.asarray(batch["band"])
                )
                block_keys = {
                    "region": region,
                    "part": np.asarray(batch["part"]) % blocks_per_region[region],
                }
                yield pa.record_batch(
                    block_keys | {name: batch[name] for name in ("track_id", "vector")}
                )

        def cluster_block(block):
            cells = cluster_into_cells(block, scorer)
            return pa.table(
                {
                    name: block[name][: len(cells["centre"])]
                    for name in ("region", "part")
                }
                | cells
            )

        assigned = banded.mapInArrow(
            assign_blocks, "region int, part int, track_id string, vector array<double>"
        )
        assigned.groupBy("region", "part").applyInArrow(
            cluster_block, _INDEX_SCHEMA
        ).write.parquet(f"{path}/cells")
        release_checkpoints(staged)
        metadata = {
            "scorer": scorer._asdict(),
            "block_rows": block_rows,
            "regions": [arr.tolist() for arr in regions],
        }
        write_json(tracks.sparkSession, f"{path}/index.json", metadata)
        return cls.load(tracks.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrackIndex:
        if (metadata := read_json(spark, f"{path}/index.json")) is None:
            raise FileNotFoundError(f"No complete track index at {path}")
        regions = Clusters(*map(np.array, metadata["regions"]))
        scorer = Scorer(**metadata["scorer"])
        return cls(
            spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/cells"),
            regions,
            scorer,
            metadata["block_rows"],
        )

    def search(
        self,
        queries: DataFrame,
        excluded: DataFrame | None = None,
        max_regions: int | None = None,
    ) -> DataFrame:
        """Run an exact search, or an approximate one over each query's top `max_regions` regions if set.

        Each query first probes one block of its best candidate region to get a lower bound on its k-th best score.
        It then probes only the blocks whose region could reach that bound. `excluded` pairs a query's key
        columns with a `track_id` to exclude; each pair is shuffled only to the block containing that track.
        """
        scorer = self.scorer
        regions = self.regions
        columns = queries.columns
        passthrough_cols = [name for name in columns if name != "vector"]
        match_schema = _extend_schema(queries, _MATCH_SCHEMA, "vector")
        if not regions.size.any():
            return create_small_df(queries.sparkSession, [], match_schema.toDDL())

        def assign_initial_region(batches):
            for batch in batches:
                for rows in iter_row_slices(len(batch), len(regions.size)):
                    initial_region = regions.most_promising(
                        scorer.points(batch[rows]), np.asarray(batch["k"][rows])
                    )
                    yield batch[rows].append_column(
                        "region", pa.array(initial_region, pa.int32())
                    )

        def probe_initial_block(query_batch, cells):
            if not len(query_batch):
                return pa.table({})
            matches, thresholds = IndexBlock(cells, scorer).search(query_batch)
            points = scorer.points(query_batch)
            candidate_regions = [
                true_column_indices(
                    regions.worth_visiting(points[rows], thresholds[rows], max_regions)
                )
                for rows in iter_row_slices(len(query_batch), len(regions.size))
            ]
            results = {
                "home": query_batch["region"],
                "floor": thresholds,
                "onward": pa.concat_arrays(candidate_regions),
                "matches": matches,
            }
            return pa.table({name: query_batch[name] for name in columns} | results)

        def probe_block(query_batch, cells):
            if not len(query_batch):
                return pa.table({})
            return query_batch.select(passthrough_cols).append_column(
                "matches", IndexBlock(cells, scorer).search(query_batch)[0]
            )

        exclusions = None if excluded is None else self._by_block(excluded)
        assigned = materialize(
            queries.mapInArrow(
                assign_initial_region, _extend_schema(queries, "region int")
            )
        )
        initial_groups = self._meet(assigned, col("part") == 0, exclusions)
        probed, metrics = materialize_measured(
            initial_groups.applyInArrow(
                probe_initial_block,
                _extend_schema(
                    queries,
                    f"home int, floor double, onward array<int>, {_MATCH_LIST_SCHEMA}",
                ),
            ),
            queries=F.count("*"),
            visits=sum_or_zero(F.size("onward")),
        )
        release_checkpoints(assigned)
        log.info(
            "%d queries made %d visits to %d regions",
            metrics["queries"],
            metrics["visits"],
            len(regions.size),
        )
        candidate_probes = probed.select(
            *columns, "home", "floor", explode("onward").alias("region")
        )
        remaining_groups = self._meet(
            candidate_probes,
            (col("region") != col("home")) | (col("part") > 0),
            exclusions,
        )
        results = remaining_groups.applyInArrow(
            probe_block, _extend_schema(queries, _MATCH_LIST_SCHEMA, "vector")
        )
        return results.unionByName(probed.select(*results.columns)).select(
            *passthrough_cols, inline("matches")
        )

    def _by_block(self, excluded: DataFrame) -> DataFrame:
        """Group each query's excluded tracks by block, so each list is bounded by the block size."""
        track_blocks = self.cells.select(
            "region", "part", explode("track_ids").alias("track_id")
        )
        query_keys = [name for name in excluded.columns if name != "track_id"]
        by_block = join_dimension(excluded, track_blocks, "track_id").groupBy(
            *query_keys, "region", "part"
        )
        return materialize(by_block.agg(collect_set("track_id").alias("skipped")))

    def _lanes(self, num_queries: int, num_entries: int) -> int:
        """Return the number of salt buckets for a region.

        A task holds a whole bucket in memory, so longer match and exclusion lists mean fewer queries per bucket.
        """
        return min(
            num_queries,
            math.ceil(
                max(
                    num_queries / self.block_rows, num_entries / ENTRIES_PER_SALT_BUCKET
                )
            ),
        )

    def _meet(
        self, probes: DataFrame, block_filter: Column, exclusions: DataFrame | None
    ):
        """Cogroup queries with the cells of the blocks they probe. Hot regions are salted by `lane` to limit skew."""
        loads = _estimate_region_loads(probes, exclusions).collect()
        query_counts = {region: count for region, count, _ in loads}
        splits = [
            (
                region,
                math.ceil(self.regions.size[region] / self.block_rows),
                self._lanes(count, entries),
            )
            for region, count, entries in loads
        ]
        splits_df = broadcast(
            create_small_df(
                probes.sparkSession, splits, "region int, parts int, lanes int"
            )
        )
        salt = pmod(xxhash64(*probes.columns), col("lanes")).cast("int")
        salted_queries = (
            probes.join(splits_df, "region")
            .select(
                *probes.columns,
                salt.alias("lane"),
                _explode_range("parts").alias("part"),
            )
            .filter(block_filter)
        )
        if exclusions is not None:
            salted_queries = salted_queries.join(
                exclusions, exclusions.columns[:-1], "left"
            )
        salted_cells = self.cells.join(splits_df, "region").select(
            *self.cells.columns, _explode_range("lanes").alias("lane")
        )
        keys = ("region", "part", "lane")
        count = sum(query_counts[region] * parts for region, parts, _ in splits)
        salted_queries, salted_cells = (
            in_bounded_tasks(df, count, *keys).groupBy(*keys)
            for df in (salted_queries, salted_cells)
        )
        return salted_queries.cogroup(salted_cells)

"""Content-based filtering: find tracks whose features are similar to a user's seed tracks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    md5,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tunelake.functions.vectors import vector_mean
from tunelake.operators.joins import join_dimension
from tunelake.operators.ranking import order_by_score, keep_first, top_n_per_group
from tunelake.operators.requests import MAX_RESULTS, MAX_SEEDS
from tunelake.recommender.features import NUM_FEATURES, ScalingStats
from tunelake.recommender.geometry import Scorer
from tunelake.recommender.search import TrackIndex
from tunelake.session import materialize, new_scratch_path

# Number of candidates each model generates per requested result.
CANDIDATES_PER_RESULT = 3
MAX_CANDIDATES = CANDIDATES_PER_RESULT * MAX_RESULTS
# Maximum number of index regions probed by an approximate search.
NEARBY_REGIONS = 6


@dataclass(frozen=True)
class ContentModel:
    """Standardised (track_id, vector) rows with their scaling statistics and an optional saved index."""

    scaling: ScalingStats
    vectors: DataFrame
    saved_index: TrackIndex | None = None

    @classmethod
    def fit(cls, matrix: DataFrame) -> ContentModel:
        materialized = materialize(matrix)
        scaling = ScalingStats.fit(materialized)
        return cls(scaling, materialized.select("track_id", scaling.vector()))

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add `vector` with an inner join on `track_id`, dropping rows with unknown tracks.

        Spark's size estimate counts an array as a single element, so without the merge hint it would try to
        broadcast the vectors of a large catalogue.
        """
        return df.join(self.vectors.hint("merge"), "track_id")

    def build_index(self, path: str) -> TrackIndex:
        return TrackIndex.build(
            self.vectors,
            path,
            Scorer(NUM_FEATURES),
            largest_k=MAX_CANDIDATES + MAX_SEEDS,
        )

    @cached_property
    def index(self) -> TrackIndex:
        return self.saved_index or self.build_index(
            new_scratch_path(self.vectors.sparkSession, "index")
        )


def _clipped_score() -> Column:
    return when(col("similarity") < 0, 0.0).otherwise(col("similarity")).alias("score")


def compute_taste_vectors(
    requests: DataFrame, model: ContentModel, key_col: str = "request_id"
) -> DataFrame:
    """Compute the mean `vector` of each request's known seeds. Duplicate seeds count once per occurrence."""
    seed_vectors = model.with_vectors(
        requests.select(key_col, "n", "seeds", explode("seeds").alias("track_id"))
    )
    return seed_vectors.groupBy(key_col, "n", "seeds").agg(
        vector_mean("vector", NUM_FEATURES).alias("vector"),
        count("*").cast("int").alias("known_seeds"),
    )


def _generate_candidates(
    requests: DataFrame, model: ContentModel, max_regions: int | None
) -> DataFrame:
    """Join requests to their ranked candidates. Requests with the same seeds and n share one search."""
    keyed_requests = requests.withColumn(
        "taste", md5(to_json(struct("n", sort_array("seeds"))))
    )
    distinct_requests = keyed_requests.select(
        "taste", "n", sort_array("seeds").alias("seeds")
    ).distinct()
    k = CANDIDATES_PER_RESULT * col("n") + size("seeds")
    queries = compute_taste_vectors(distinct_requests, model, "taste").select(
        "taste", "seeds", "vector", k.alias("k")
    )
    matches = model.index.search(queries, max_regions=max_regions)
    flagged = matches.withColumn(
        "is_seed", array_contains("seeds", col("track_id"))
    ).drop("seeds")
    rank = row_number().over(Window.partitionBy("taste").orderBy("place"))
    ranked = (
        top_n_per_group(
            flagged,
            ["taste"],
            order_by_score("similarity"),
            MAX_CANDIDATES + MAX_SEEDS,
            "place",
        )
        .filter((col("place") <= col("k")) & ~col("is_seed"))
        .select("taste", rank.alias("rank"), "track_id", _clipped_score())
    )
    return join_dimension(keyed_requests, ranked, "taste")


def content_candidates(
    requests: DataFrame, model: ContentModel, key_col: str = "request_id"
) -> DataFrame:
    """Find the 3n + len(seeds) tracks nearest to each (key_col, n, seeds) row's taste vector, then drop the seeds."""
    return _generate_candidates(requests, model, None).select(
        key_col, "rank", "track_id", "score"
    )


def find_approximate_candidates(
    requests: DataFrame, model: ContentModel, key_col: str = "request_id"
) -> DataFrame:
    """Return up to 3n candidates per request from the index regions nearest to its taste vector."""
    ranked = _generate_candidates(requests, model, NEARBY_REGIONS).filter(
        col("rank") <= CANDIDATES_PER_RESULT * col("n")
    )
    return ranked.select(key_col, "rank", "track_id", "score")


def similar_tracks(
    model: ContentModel, top_n: int = 10, exact: bool = True
) -> DataFrame:
    """Return the `top_n` most similar tracks for each track, excluding the track itself."""
    k = top_n + 1
    queries = model.vectors.select(
        col("track_id").alias("source_id"), "vector", lit(k).alias("k")
    )
    matches = model.index.search(queries, max_regions=None if exact else NEARBY_REGIONS)
    neighbours = matches.filter(col("source_id") != col("track_id"))
    return top_n_per_group(
        neighbours, ["source_id"], order_by_score("similarity"), top_n
    ).select(
        col("source_id").alias("track_id"),
        "rank",
        col("track_id").alias("similar_track_id"),
        _clipped_score(),
    )


def find_cold_start_neighbours(model: ContentModel, plays: DataFrame) -> DataFrame:
    """For each track without plays, return the most similar played track and its distinct listener count."""
    listener_counts = plays.groupBy("track_id").agg(
        count_distinct("user_id").alias("audience")
    )
    warm_tracks = materialize(model.with_vectors(listener_counts))
    cold_tracks = model.vectors.join(
        warm_tracks, "track_id", "left_anti"
    ).withColumnRenamed("track_id", "cold_id")
    index = TrackIndex.build(
        warm_tracks,
        new_scratch_path(plays.sparkSession, "index"),
        Scorer(NUM_FEATURES),
        largest_k=1,
    )
    matches = index.search(cold_tracks.withColumn("k", lit(1)))
    nearest = keep_first(matches, ["cold_id"], order_by_score("similarity")).join(
        warm_tracks.drop("vector"), "track_id"
    )
    return cold_tracks.join(nearest, "cold_id", "left").select(
        col("cold_id").alias("track_id"),
        col("track_id").alias("nearest_track_id"),
        _clipped_score(),
        "audience",
    )


def build_seed_requests(play_counts: DataFrame, n: int) -> DataFrame:
    """Build one (user_id, n, seeds) request per user, seeded with their most played tracks."""
    top_tracks = top_n_per_group(
        play_counts, ["user_id"], [desc("plays"), "track_id"], MAX_SEEDS
    )
    seeds = sort_array(collect_list("track_id"))
    return top_tracks.groupBy("user_id").agg(lit(n).alias("n"), seeds.alias("seeds"))

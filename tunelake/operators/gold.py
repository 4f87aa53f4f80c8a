"""Gold star schema: staging views over silver, two dimensions and the audio features fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnull,
    lit,
    percentile,
    size,
    struct,
)

from tunelake.functions.scalars import clip_unit
from tunelake.operators.joins import join_dimension

# Weights of track popularity and artist popularity in the composite score.
TRACK_WEIGHT = 0.6
ARTIST_WEIGHT = 0.4


def stage_tracks(tracks_df: DataFrame) -> DataFrame:
    typed_df = tracks_df.withColumn("popularity", col("popularity").try_cast("int"))
    return typed_df.withColumnRenamed("popularity", "track_popularity")


def stage_artists(artists_df: DataFrame) -> DataFrame:
    typed_df = artists_df.withColumn("popularity", col("popularity").try_cast("int"))
    return typed_df.withColumnsRenamed(
        {"name": "artist_name", "popularity": "artist_popularity"}
    )


def build_staging_views(silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the silver tables with the names and types that the gold models expect."""
    return {
        "stg_silver_tracks": stage_tracks(silver_tables["tracks"]),
        "stg_silver_artists": stage_artists(silver_tables["artists"]),
        "stg_silver_audio_features": silver_tables["audio_features"],
    }


def global_median(
    df: DataFrame, column_name: str, frequency: Column | int = 1
) -> Column:
    """Return the exact median, weighted by `frequency`, as a scalar subquery; 0 if there are no values.

    Only one count per distinct value is shuffled, which is cheap for a 0 to 100 score.
    """
    return df.agg(coalesce(percentile(column_name, 0.5, frequency), lit(0.0))).scalar()


def dim_artists(artists_df: DataFrame) -> DataFrame:
    return stage_artists(artists_df).withColumnRenamed(
        "artist_popularity", "popularity"
    )


def dim_artists_imputed(artists_df: DataFrame) -> DataFrame:
    """Build the artist dimension, imputing missing popularity with the median across artists."""
    dimension_df = dim_artists(artists_df)
    return dimension_df.select(
        "artist_id",
        "artist_name",
        coalesce("popularity", global_median(dimension_df, "popularity")).alias(
            "artist_popularity"
        ),
        isnull("popularity").alias("imputed"),
        "primary_genre",
        col("followers").alias("follower_count"),
    )


def dim_tracks(tracks_df: DataFrame, artists_df: DataFrame) -> DataFrame:
    """Build the track dimension with the primary artist's genre and a composite of track and artist popularity.

    Missing artist popularity is imputed with the median artist popularity, weighted by track count.
    """
    staged_df = stage_tracks(tracks_df)
    primary_artists_df = stage_artists(artists_df).select(
        col("artist_id").alias("primary_artist_id"),
        "artist_popularity",
        "primary_genre",
    )
    joined_df = join_dimension(
        staged_df, primary_artists_df, "primary_artist_id", "left"
    )
    track_popularity = coalesce("track_popularity", lit(0))
    track_counts_df = (
        staged_df.groupBy("primary_artist_id")
        .count()
        .join(primary_artists_df, "primary_artist_id")
    )
    artist_popularity = coalesce(
        "artist_popularity",
        global_median(track_counts_df, "artist_popularity", col("count")),
    )
    scored_df = joined_df.withColumn(
        "blend",
        TRACK_WEIGHT * track_popularity / 100 + ARTIST_WEIGHT * artist_popularity / 100,
    )
    return scored_df.select(
        *staged_df.columns,
        coalesce("primary_genre", lit("unknown")).alias("primary_genre"),
        clip_unit(col("blend")).alias("composite_popularity"),
    )


def _distinct_track_keys(tracks_df: DataFrame) -> DataFrame:
    """Deduplicate track keys to prevent fan-out in the fact join, which reuses this shuffle."""
    keys_df = tracks_df.groupBy("track_id").agg(
        collect_set(struct("primary_artist_id", "album_id")).alias("keys")
    )
    return keys_df.select("track_id", inline("keys"))


def fact_audio_features_with_orphans(
    features_df: DataFrame, tracks_df: DataFrame
) -> DataFrame:
    """Return all audio features with their artist and album keys; `has_track` is false until the track arrives."""
    keys_df = _distinct_track_keys(tracks_df).withColumn("has_track", lit(True))
    measure_cols = [name for name in features_df.columns if name != "track_id"]
    return (
        features_df.join(keys_df, "track_id", "left")
        .select(*keys_df.columns, *measure_cols)
        .fillna({"has_track": False})
    )


def fact_audio_features(features_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Return audio features that have a matching track, with their artist and album keys."""
    return _distinct_track_keys(tracks_df).join(features_df, "track_id")


def summarize_track_versions(daily_tracks_df: DataFrame) -> DataFrame:
    """Return each track's latest date, duplicate count and number of distinct (artist, album) pairs in a daily table."""
    return daily_tracks_df.groupBy("track_id").agg(
        F.max("logical_date").alias("logical_date"),
        (count("*") - 1).alias("duplicates_removed"),
        size(collect_set(struct("primary_artist_id", "album_id")))
        .cast("bigint")
        .alias("key_versions"),
    )


def build_gold_models(silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the three gold tables, keyed by name."""
    return {
        "dim_tracks": dim_tracks(silver_tables["tracks"], silver_tables["artists"]),
        "dim_artists": dim_artists(silver_tables["artists"]),
        "fact_audio_features": fact_audio_features(
            silver_tables["audio_features"], silver_tables["tracks"]
        ),
    }

"""Accuracy, diversity and coverage metrics for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from tunelake.operators.ranking import top_n_per_group
from tunelake.session import create_small_df

PRECISION_TARGET = 0.2
GENRES_TARGET = 3
COVERAGE_TARGET = 0.8


def compute_precision_recall(
    recommendations: DataFrame, relevant: DataFrame, k: int = 10
) -> DataFrame:
    """Compute precision@k and recall@k per user in `relevant`, which must hold distinct (user_id, track_id) pairs."""
    top_k = recommendations.filter(col("rank") <= k).select(
        "user_id", "track_id", "rank"
    )
    hits = col("hits")
    return (
        relevant.join(top_k, ["user_id", "track_id"], "left")
        .groupBy("user_id")
        .agg(count("*").alias("relevant"), count("rank").alias("hits"))
        .withColumns(
            {f"precision_at_{k}": hits / k, f"recall_at_{k}": hits / col("relevant")}
        )
    )


def most_recommended(
    recommendations: DataFrame, dim_tracks: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top `limit` tracks and top `limit` artists by recommendation count."""
    ids_by_kind = create_map(
        lit("track"), "track_id", lit("artist"), "primary_artist_id"
    )
    counts = (
        recommendations.join(
            dim_tracks.select("track_id", "primary_artist_id"), "track_id", "left"
        )
        .select("request_id", explode(ids_by_kind).alias("kind", "id"))
        .filter(isnotnull("id"))
        .groupBy("kind", "id")
        .agg(
            count("*").alias("recommendations"),
            count_distinct("request_id").alias("requests"),
        )
    )
    ranked = top_n_per_group(counts, ["kind"], [desc("recommendations"), "id"], limit)
    return ranked.select("kind", "rank", "id", "recommendations", "requests")


def genre_diversity(recommendations: DataFrame, k: int = 10) -> DataFrame:
    """Return the distinct genre count and most frequent genre in each request's top k tracks."""
    genre_counts = (
        recommendations.filter(col("rank") <= k)
        .groupBy("request_id", "primary_genre")
        .count()
    )
    return genre_counts.groupBy("request_id").agg(
        F.sum("count").cast("int").alias("tracks"),
        count("*").cast("int").alias("genres"),
        F.min(struct(-col("count"), "primary_genre"))["primary_genre"].alias(
            "top_genre"
        ),
        (F.max("count") / F.sum("count")).alias("top_genre_share"),
        (count("*") > GENRES_TARGET).alias("meets_target"),
    )


def catalog_coverage(
    dim_tracks: DataFrame, recommendable: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return the counts and shares of recommendable and recommended tracks, per genre and overall (`all`)."""
    recommended_ids = recommendations.select("track_id").distinct()
    flagged_tracks = (
        dim_tracks.join(
            recommendable.select("track_id", lit(1).alias("recommendable")),
            "track_id",
            "left",
        )
        .join(recommended_ids.withColumn("recommended", lit(1)), "track_id", "left")
        .select(
            explode(array("primary_genre", lit("all"))).alias("primary_genre"),
            lit(1).alias("tracks"),
            "recommendable",
            "recommended",
        )
        .fillna(0)
    )
    schema = "primary_genre string, tracks int, recommendable int, recommended int"
    default_total_row = create_small_df(
        dim_tracks.sparkSession, [("all", 0, 0, 0)], schema
    )
    coverage = try_divide("recommendable", "tracks")
    return (
        flagged_tracks.unionByName(default_total_row)
        .groupBy("primary_genre")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("tracks", "recommendable", "recommended")
            )
        )
        .withColumns(
            {
                "coverage": coverage,
                "recommended_share": try_divide("recommended", "tracks"),
                "meets_target": coalesce(coverage > COVERAGE_TARGET, lit(False)),
            }
        )
    )

"""Distribution statistics for the scaled audio features across the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    least,
    lit,
    percentile_approx,
    try_divide,
)

from tunelake.operators.silver import MEASURE_BOUNDS
from tunelake.session import create_small_df


def _unpivot_features(fact_df: DataFrame, *id_cols: str) -> DataFrame:
    return fact_df.unpivot(
        list(id_cols), list(MEASURE_BOUNDS), "feature", "value"
    ).filter(isnotnull("value"))


def feature_histogram(fact_df: DataFrame, bins: int = 20) -> DataFrame:
    """Count tracks per feature in equal-width bins over [0, 1], including empty bins."""
    empty_bins = [
        (feature, index, 0) for feature in MEASURE_BOUNDS for index in range(bins)
    ]
    bin_index = least(floor(col("value") * bins), lit(bins - 1)).cast("int")
    return (
        _unpivot_features(fact_df)
        .select("feature", bin_index.alias("bin"), lit(1).alias("tracks"))
        .unionByName(
            create_small_df(
                fact_df.sparkSession, empty_bins, "feature string, bin int, tracks int"
            )
        )
        .groupBy("feature", "bin")
        .agg(F.sum("tracks").alias("tracks"))
        .withColumn(
            "share",
            try_divide("tracks", F.sum("tracks").over(Window.partitionBy("feature"))),
        )
    )


def feature_quantiles(fact_df: DataFrame, dim_tracks_df: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quartiles (from a mergeable sketch) per genre and feature."""
    with_genre_df = fact_df.join(
        dim_tracks_df.select("track_id", "primary_genre"), "track_id"
    )
    quartiles = [
        col("quartiles")[index].alias(name)
        for index, name in enumerate(("p25", "p50", "p75"))
    ]
    return (
        _unpivot_features(with_genre_df, "primary_genre")
        .groupBy("primary_genre", "feature")
        .agg(
            count("*").alias("tracks"),
            F.min("value").alias("lowest"),
            percentile_approx("value", [0.25, 0.5, 0.75], 1000).alias("quartiles"),
            F.max("value").alias("highest"),
        )
        .select("primary_genre", "feature", "tracks", "lowest", *quartiles, "highest")
    )

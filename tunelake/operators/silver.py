"""Clean raw records into one flat, typed row per ID.

Invalid records are dropped before deduplication, so a later valid record is kept when the first one is invalid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    nullif,
    struct,
)

from tunelake.functions.genres import categorize_genres
from tunelake.functions.scalars import any_of, has_text, nan_to_null, normalize_range
from tunelake.functions.times import day_of, truncate_to_hour, parse_release_date
from tunelake.operators.ranking import SortOrder, keep_first

FILE_ORDER = ("file_path", "pos")

# Raw (min, max) bounds used to normalize each audio measure to [0, 1].
MEASURE_BOUNDS = {
    "danceability": (0.0, 1.0),
    "energy": (0.0, 1.0),
    "valence": (0.0, 1.0),
    "tempo": (50.0, 250.0),
    "key": (0.0, 11.0),
    "loudness": (-60.0, 0.0),
    "time_signature": (3.0, 7.0),
    "speechiness": (0.0, 1.0),
    "acousticness": (0.0, 1.0),
    "instrumentalness": (0.0, 1.0),
    "liveness": (0.0, 1.0),
}
CORE_MEASURES = ("danceability", "energy", "tempo")


def has_missing_values(dataset: str) -> Column:
    """Check whether a raw record is missing a required value other than its ID."""
    if dataset == "audio_features":
        return any_of(nan_to_null(name).isNull() for name in CORE_MEASURES)
    return isnull("name")


def is_incomplete(dataset: str) -> Column:
    return has_text("id") & has_missing_values(dataset)


def is_valid_record(dataset: str) -> Column:
    return has_text("id") & ~has_missing_values(dataset)


def deduplicate_valid_records(
    raw_df: DataFrame,
    dataset: str,
    order: SortOrder = FILE_ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the first valid record per ID in each group defined by the `within` columns."""
    return keep_first(raw_df.filter(is_valid_record(dataset)), [*within, "id"], order)


def flatten_tracks(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten raw track records into silver columns, preceded by any `passthrough_cols`."""
    primary_artist = get("artists", 0)
    return records.select(
        *passthrough_cols,
        col("id").alias("track_id"),
        "name",
        "popularity",
        "duration_ms",
        "explicit",
        nullif(primary_artist["id"], lit("")).alias("primary_artist_id"),
        primary_artist["name"].alias("primary_artist_name"),
        col("album.id").alias("album_id"),
        col("album.name").alias("album_name"),
        parse_release_date(col("album.release_date")).alias("release_date"),
    )


def clean_tracks(
    raw_df: DataFrame, order: SortOrder = FILE_ORDER, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and flatten valid track records."""
    return flatten_tracks(
        deduplicate_valid_records(raw_df, "tracks", order, within), *within
    )


def get_valid_track_ids(raw_df: DataFrame) -> DataFrame:
    """Return the distinct IDs of valid tracks, avoiding the cost of deduplicating full records."""
    return (
        raw_df.filter(is_valid_record("tracks"))
        .select(col("id").alias("track_id"))
        .distinct()
    )


def clean_audio_features(
    raw_df: DataFrame, order: SortOrder = FILE_ORDER, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate valid audio feature records by track and normalize their measures to [0, 1]."""
    normalized_cols = [
        normalize_range(nan_to_null(name), *bounds).alias(name)
        for name, bounds in MEASURE_BOUNDS.items()
    ]
    deduplicated = deduplicate_valid_records(raw_df, "audio_features", order, within)
    return deduplicated.select(
        *within, col("id").alias("track_id"), *normalized_cols, "mode", "duration_ms"
    )


def clean_artists(
    raw_df: DataFrame, order: SortOrder = FILE_ORDER, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and flatten valid artist records, deriving a broad primary genre from their genre tags."""
    genres = concat_ws(",", "genres")
    return deduplicate_valid_records(raw_df, "artists", order, within).select(
        *within,
        col("id").alias("artist_id"),
        "name",
        "popularity",
        col("followers.total").alias("followers"),
        genres.alias("genres"),
        categorize_genres(genres).alias("primary_genre"),
    )


CLEANERS = {
    "tracks": clean_tracks,
    "audio_features": clean_audio_features,
    "artists": clean_artists,
}


def clean_by_day(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Clean records separately for each landing date, returned as `logical_date`."""
    return CLEANERS[dataset](
        raw_df.withColumn("logical_date", day_of("landed_at")), within=["logical_date"]
    )


def compute_range_warnings(raw_features: DataFrame) -> DataFrame:
    """Count each measure's missing, below-range, above-range and in-range raw values in valid, deduplicated records."""
    measure_counts = []
    for name, (low, high) in MEASURE_BOUNDS.items():
        value = nan_to_null(name)
        measure_counts.append(
            struct(
                lit(name).alias("feature"),
                lit(low).alias("low"),
                lit(high).alias("high"),
                count_if(value.isNull()).alias("missing"),
                count_if(value < low).alias("below"),
                count_if(value > high).alias("above"),
                count_if(value.between(low, high)).alias("in_range"),
            )
        )
    return (
        deduplicate_valid_records(raw_features, "audio_features")
        .agg(array(*measure_counts).alias("counts"))
        .select(inline("counts"))
    )


def cleaning_metrics(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Count raw records per landing date by cleaning outcome: missing ID, incomplete, duplicate or kept."""
    landed_date = day_of("landed_at").alias("landed_date")
    raw_counts = raw_df.groupBy(landed_date).agg(
        count("*").alias("raw_rows"),
        count_if(~has_text("id")).alias("no_id"),
        count_if(is_incomplete(dataset)).alias("incomplete"),
    )
    clean_count = coalesce("count", lit(0))
    return raw_counts.join(
        deduplicate_valid_records(raw_df, dataset).groupBy(landed_date).count(),
        "landed_date",
        "left",
    ).select(
        lit(dataset).alias("dataset"),
        *raw_counts.columns,
        (col("raw_rows") - col("no_id") - col("incomplete") - clean_count).alias(
            "duplicates"
        ),
        clean_count.alias("kept"),
    )


def compute_hourly_drop_rate(raw_features: DataFrame) -> DataFrame:
    """Compute the fraction of invalid audio feature records per landing hour. Supports streaming input."""
    counts = raw_features.groupBy(
        truncate_to_hour("landed_at").alias("landed_hour")
    ).agg(
        count("*").alias("records"),
        count_if(~has_text("id")).alias("no_id"),
        count_if(is_incomplete("audio_features")).alias("incomplete"),
    )
    return counts.withColumn(
        "drop_rate", (col("no_id") + col("incomplete")) / col("records")
    )

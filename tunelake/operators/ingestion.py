"""Select the records to ingest from the music service's API response pages for all users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tunelake.functions.scalars import has_text, nan_to_null, last_path_segment
from tunelake.functions.times import day_of
from tunelake.operators.joins import join_dimension
from tunelake.operators.ranking import (
    keep_first,
    keep_last,
    top_n_overall,
    top_n_per_group,
    union_all,
)
from tunelake.sources.inputs import MEASURES

# Top-list time ranges that reflect recent listening, in priority order.
TIME_RANGES = ("short_term", "medium_term")
# Genres to search when a user's artists have no genre tags.
FALLBACK_GENRES = (
    "pop",
    "rock",
    "hip-hop",
    "electronic",
    "jazz",
    "r-n-b",
    "country",
    "classical",
)
GENRES_PER_USER = 10
TRACKS_PER_GENRE = 50


def explode_list_entries(
    pages_df: DataFrame, array_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Explode an array column into (user_id, page_id, pos, record) rows, dropping entries without an id."""
    entries_df = pages_df.select(
        "user_id", "page_id", *extra_cols, posexplode(array_col).alias("pos", "record")
    )
    return entries_df.filter(has_text("record.id"))


def get_known_ids(manifest_df: DataFrame, dataset: str, output_col: str) -> DataFrame:
    return manifest_df.filter(col("dataset") == dataset).select(
        col("id").alias(output_col)
    )


def _is_recent_top_list(endpoint: str) -> Column:
    return (col("endpoint") == endpoint) & col("time_range").isin(*TIME_RANGES)


def _time_range_priority() -> Column:
    return array_position(lit(list(TIME_RANGES)), col("time_range"))


def extract_favourite_artists(pages_df: DataFrame) -> DataFrame:
    """Extract top and followed artist entries, with `seen` as the sort key within each user."""
    is_followed = col("endpoint") == "followed_artists"
    precedence = (
        when(is_followed, len(TIME_RANGES) + 1)
        .otherwise(_time_range_priority())
        .alias("precedence")
    )
    entries_df = explode_list_entries(
        pages_df.filter(is_followed | _is_recent_top_list("top_artists")),
        "artists",
        precedence,
    )
    sort_key = struct("precedence", "page_id", "pos")
    return entries_df.select(
        "user_id", col("record.id").alias("artist_id"), sort_key.alias("seen"), "record"
    )


def _explode_favourite_genres(favourites_df: DataFrame) -> DataFrame:
    exploded_genres = posexplode("record.genres").alias("tag_pos", "genre")
    return favourites_df.select("user_id", "artist_id", "seen", exploded_genres).filter(
        isnotnull("genre")
    )


def merge_user_artists(favourites_df: DataFrame) -> DataFrame:
    """Merge entries per user and artist, keeping the first entry's attributes and all genres in first-seen order."""
    keys = ["user_id", "artist_id"]
    attributes = struct("record.name", "record.popularity", "record.followers")
    first_entries_df = favourites_df.groupBy(*keys).agg(
        min_by(attributes, "seen").alias("first"), count("*").alias("entries")
    )
    genres_df = (
        _explode_favourite_genres(favourites_df)
        .groupBy(*keys, "genre")
        .agg(F.min(struct("seen", "tag_pos")).alias("appearance"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("appearance", "genre")))["genre"].alias(
                "genres"
            )
        )
    )
    genres = coalesce("genres", array()).alias("genres")
    return first_entries_df.join(genres_df, keys, "left").select(
        *keys, "first.*", genres, "entries"
    )


def get_top_genres(pages_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the genres with the most distinct top or followed artists across all users."""
    counts_df = (
        _explode_favourite_genres(extract_favourite_artists(pages_df))
        .groupBy("genre")
        .agg(
            count_distinct("artist_id").alias("artist_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    return top_n_overall(counts_df, [desc("artist_count"), "genre"], limit).select(
        "rank", *counts_df.columns
    )


def _ranked_genre_array(genres: Sequence[str], origin: str) -> Column:
    return transform(
        lit(list(dict.fromkeys(genres))).cast("array<string>"),
        lambda genre, index: struct(
            (index + 1).alias("rank"),
            genre.alias("genre"),
            lit(0).cast("bigint").alias("artist_count"),
            lit(origin).alias("origin"),
        ),
    )


def select_search_genres(
    pages_df: DataFrame,
    genres: Sequence[str] | None = None,
    favourites_df: DataFrame | None = None,
) -> DataFrame:
    """Return ranked search genres per user: `genres` if given, else the user's most frequent, else the fallback.

    Pass a materialized `extract_favourite_artists` result as `favourites_df` to avoid an extra scan. The same
    applies to `get_search_hits` and `candidate_tracks`.
    """
    users_df = pages_df.select("user_id").distinct()
    if genres is not None:
        return users_df.select("user_id", inline(_ranked_genre_array(genres, "given")))
    genres_df = _explode_favourite_genres(
        extract_favourite_artists(pages_df) if favourites_df is None else favourites_df
    )
    counts_df = genres_df.groupBy("user_id", "genre").agg(
        count_distinct("artist_id").alias("artist_count")
    )
    top_genres_df = top_n_per_group(
        counts_df, ["user_id"], [desc("artist_count"), "genre"], GENRES_PER_USER
    )
    derived_genres = array(
        struct("rank", "genre", "artist_count", lit("derived").alias("origin"))
    )
    search_genres = when(
        isnull("rank"), _ranked_genre_array(FALLBACK_GENRES, "fallback")
    ).otherwise(derived_genres)
    return users_df.join(top_genres_df, "user_id", "left").select(
        "user_id", inline(search_genres)
    )


def get_search_hits(
    pages_df: DataFrame,
    genres: Sequence[str] | None = None,
    tracks_per_genre: int = TRACKS_PER_GENRE,
    favourites_df: DataFrame | None = None,
) -> DataFrame:
    """Take the top results for each of a user's search genres and keep the last hit per user and track."""
    search_genres_df = select_search_genres(pages_df, genres, favourites_df).select(
        "user_id", "genre", "rank"
    )
    results_df = explode_list_entries(
        pages_df.filter(col("endpoint") == "search"), "tracks", "genre", "page_offset"
    )
    result_order = [asc_nulls_last("page_offset"), "page_id", "pos"]
    hits_df = (
        top_n_per_group(
            results_df,
            ["user_id", "genre"],
            result_order,
            tracks_per_genre,
            "hit_number",
        )
        .join(search_genres_df, ["user_id", "genre"])
        .withColumn("track_id", col("record.id"))
        .withColumn("hits", count("*").over(Window.partitionBy("user_id", "track_id")))
    )
    deduplicated_df = keep_last(
        hits_df, ["user_id", "track_id"], ["rank", "hit_number"]
    )
    return deduplicated_df.select(
        "user_id", "track_id", "genre", "hit_number", "record", "hits"
    )


def candidate_tracks(
    pages_df: DataFrame,
    genres: Sequence[str] | None = None,
    tracks_per_genre: int = TRACKS_PER_GENRE,
    favourites_df: DataFrame | None = None,
) -> DataFrame:
    """Return one record per user and track, preferring a search hit over the first top-list entry."""
    search_hits_df = get_search_hits(
        pages_df, genres, tracks_per_genre, favourites_df
    ).select(
        "user_id", "record", lit("search").alias("origin"), lit(0).alias("precedence")
    )
    top_tracks_df = explode_list_entries(
        pages_df.filter(_is_recent_top_list("top_tracks")),
        "tracks",
        col("time_range").alias("origin"),
        _time_range_priority().alias("precedence"),
    )
    candidates_df = top_tracks_df.unionByName(
        search_hits_df, allowMissingColumns=True
    ).withColumn("track_id", col("record.id"))
    deduplicated_df = keep_first(
        candidates_df, ["user_id", "track_id"], ["precedence", "page_id", "pos"]
    )
    return deduplicated_df.select("user_id", "track_id", "origin", "record")


def flag_new_tracks(candidates_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Add an `is_new` flag that is true for tracks not in the manifest."""
    known_df = get_known_ids(manifest_df, "tracks", "track_id").withColumn(
        "known", lit(True)
    )
    return candidates_df.join(known_df, "track_id", "left").select(
        *candidates_df.columns, isnull("known").alias("is_new")
    )


def get_new_track_records(
    candidates_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Return one raw record per candidate track not in the manifest, taken from the lowest `user_id`."""
    deduplicated_df = keep_first(candidates_df, ["track_id"], ["user_id"])
    return (
        flag_new_tracks(deduplicated_df, manifest_df)
        .filter("is_new")
        .select("record.*")
    )


def artist_fetch_plan(
    favourites_df: DataFrame, new_tracks_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """List new artists from new track credits and user favourites; `at_hand` marks favourites, which need no fetch."""
    track_artists_df = new_tracks_df.select(
        explode(array_distinct("artists.id")).alias("artist_id"),
        lit(False).alias("favoured"),
    )
    favourite_artists_df = favourites_df.select(
        "artist_id", lit(True).alias("favoured")
    )
    return (
        track_artists_df.filter(has_text("artist_id"))
        .unionByName(favourite_artists_df)
        .groupBy("artist_id")
        .agg(
            bool_or("favoured").alias("at_hand"),
            count_if(~col("favoured")).alias("new_tracks"),
        )
        .join(
            get_known_ids(manifest_df, "artists", "artist_id"), "artist_id", "left_anti"
        )
    )


def get_new_artist_records(
    pages_df: DataFrame, favourites_df: DataFrame, plan_df: DataFrame
) -> DataFrame:
    """Return raw records for artists in the fetch plan, preferring a user's merged record over the first fetched."""
    user_artists_df = (
        merge_user_artists(favourites_df)
        .withColumnRenamed("artist_id", "id")
        .drop("entries")
    )
    fetched_df = explode_list_entries(
        pages_df.filter(col("endpoint") == "artists"), "artists"
    ).select("page_id", "pos", "record.*")
    candidates_df = user_artists_df.unionByName(fetched_df, allowMissingColumns=True)
    deduplicated_df = keep_first(
        candidates_df, ["id"], [asc_nulls_last("user_id"), "page_id", "pos"]
    )
    planned_ids_df = plan_df.select(col("artist_id").alias("id"))
    return deduplicated_df.join(planned_ids_df, "id", "left_semi").drop(
        "user_id", "page_id", "pos"
    )


def get_provider_id_mapping(responses_df: DataFrame) -> DataFrame:
    """Map each catalogue track id to the provider id from its latest lookup."""
    lookups_df = responses_df.filter(
        (col("endpoint") == "lookup") & has_text("provider_id")
    )
    mapping_df = lookups_df.withColumn("track_id", last_path_segment("href")).filter(
        has_text("track_id")
    )
    return keep_last(mapping_df, ["track_id"], ["response_id"]).select(
        "track_id", "provider_id"
    )


def resolve_provider_features(responses_df: DataFrame) -> DataFrame:
    """Return the provider's latest raw measures, keyed by catalogue track id."""
    features_df = responses_df.filter(
        (col("endpoint") == "features") & has_text("provider_id")
    )
    measure_cols = [
        col(name) if name == "mode" else nan_to_null(name).alias(name)
        for name in MEASURES
    ]
    latest_df = keep_last(features_df, ["provider_id"], ["response_id"])
    return join_dimension(
        get_provider_id_mapping(responses_df), latest_df, "provider_id"
    ).select("track_id", "provider_id", *measure_cols)


def build_feature_records(
    responses_df: DataFrame, track_ids_df: DataFrame
) -> DataFrame:
    """Build raw audio feature records for the given tracks (column `id`) that the provider can resolve."""
    resolved_df = resolve_provider_features(responses_df).select(
        col("track_id").alias("id"), *MEASURES
    )
    return resolved_df.join(track_ids_df.select("id"), "id", "left_semi")


def reconcile_manifest(
    manifest_df: DataFrame, bronze_tables: dict[str, DataFrame]
) -> DataFrame:
    """Label each id as `known` (in both the manifest and bronze), `added` (bronze only) or `not_landed`."""
    landed_df = (
        union_all(
            df.select(lit(dataset).alias("dataset"), "id", "landed_at")
            for dataset, df in bronze_tables.items()
        )
        .filter(has_text("id"))
        .groupBy("dataset", "id")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    status = (
        when(isnull("added_at"), "added")
        .when(isnull("landed_at"), "not_landed")
        .otherwise("known")
    )
    return manifest_df.join(landed_df, ["dataset", "id"], "full").select(
        "dataset",
        "id",
        status.alias("status"),
        coalesce("added_at", "landed_at").alias("added_at"),
    )


def extract_referenced_ids(pages_df: DataFrame) -> DataFrame:
    """Extract (dataset, id) for every track and artist listed or credited in a page. Supports streaming."""

    def dataset_ids_struct(dataset: str, ids: Column) -> Column:
        return struct(lit(dataset).alias("dataset"), array_distinct(ids).alias("ids"))

    track_artist_ids = flatten(array_compact("tracks.artists"))["id"]
    id_lists = array(
        dataset_ids_struct("tracks", col("tracks.id")),
        dataset_ids_struct("artists", col("artists.id")),
        dataset_ids_struct("artists", track_artist_ids),
    )
    return (
        pages_df.select(inline(id_lists))
        .select("dataset", explode("ids").alias("id"))
        .filter(has_text("id"))
    )


def build_user_list_batches(pages_df: DataFrame) -> DataFrame:
    """Serialize each non-empty top or followed list to a JSON `body` and derive its bronze folder.

    The time range becomes part of the path, so a page is rejected if that value is not a safe path segment.
    """
    endpoint = col("endpoint")
    is_followed = endpoint == "followed_artists"
    is_top_tracks = endpoint == "top_tracks"
    tracks = array_compact("tracks")
    artists = array_compact("artists")
    data_type = when(is_followed, endpoint).otherwise(concat(lit("user_"), endpoint))
    partition = when(~is_followed, col("time_range"))
    is_path_safe = partition.isNull() | partition.rlike(r"\A[A-Za-z0-9_-]+\z")
    json_options = {"ignoreNullFields": "false"}
    batches_df = pages_df.filter(
        endpoint.isin("top_tracks", "top_artists", "followed_artists")
    ).select(
        "page_id",
        "user_id",
        data_type.alias("data_type"),
        when(is_path_safe, "written").otherwise("rejected").alias("status"),
        when(
            is_path_safe,
            concat_ws("/", data_type, partition, day_of("fetched_at").cast("string")),
        ).alias("folder"),
        when(is_top_tracks, array_size(tracks))
        .otherwise(array_size(artists))
        .cast("bigint")
        .alias("record_count"),
        when(is_top_tracks, to_json(tracks, json_options))
        .otherwise(to_json(artists, json_options))
        .alias("body"),
    )
    return batches_df.filter(col("record_count") > 0)


def fact_user_top_tracks(pages_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Return catalogue tracks and their ranks from the latest top list per user and time range."""
    top_lists_df = pages_df.filter(_is_recent_top_list("top_tracks"))
    latest_df = keep_last(
        top_lists_df, ["user_id", "time_range"], ["fetched_at", "page_id"]
    )
    exploded_tracks = posexplode(array_compact("tracks")["id"]).alias("pos", "track_id")
    ranked_df = (
        latest_df.select("user_id", "time_range", "fetched_at", exploded_tracks)
        .groupBy("user_id", "time_range", "fetched_at", "track_id")
        .agg((F.min("pos") + 1).alias("rank"))
    )
    joined_df = join_dimension(
        ranked_df, tracks_df.select("track_id", "primary_artist_id"), "track_id"
    )
    return joined_df.select(
        "user_id", "time_range", "track_id", "rank", "primary_artist_id", "fetched_at"
    )

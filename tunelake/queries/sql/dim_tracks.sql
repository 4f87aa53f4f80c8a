SELECT track_id, name, try_cast(t.popularity AS INT) AS track_popularity, duration_ms, explicit, primary_artist_id,
    primary_artist_name, album_id, album_name, release_date, coalesce(a.primary_genre, 'unknown') AS primary_genre,
    least(1, greatest(0, 0.6 * coalesce(track_popularity::DOUBLE, 0) / 100
        + 0.4 * coalesce(a.popularity, median(a.popularity::DOUBLE) OVER (), 0) / 100)) AS composite_popularity
FROM {silver_tracks} t LEFT JOIN {dim_artists} a ON primary_artist_id = artist_id

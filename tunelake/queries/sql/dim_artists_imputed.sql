SELECT artist_id, artist_name, coalesce(popularity, median(popularity::DOUBLE) OVER (), 0) AS artist_popularity,
    popularity IS NULL AS imputed, primary_genre, followers AS follower_count
FROM {dim_artists}

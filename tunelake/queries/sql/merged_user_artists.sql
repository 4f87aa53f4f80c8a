WITH tags AS (
    SELECT user_id, artist_id, string_agg(genre, ',' ORDER BY appearance) AS joined, count(*) AS total
    FROM {user_artist_tags}
    GROUP BY ALL
)
SELECT user_id, artist_id, entry.name AS name, entry.popularity AS popularity, entry.followers.total AS followers,
    coalesce(joined, '') AS genres, coalesce(total, 0)::INT AS genre_count,
    count(*) OVER (PARTITION BY user_id, artist_id) AS entries
FROM {favourite_artist_entries} LEFT JOIN tags USING (user_id, artist_id)
QUALIFY row_number() OVER (PARTITION BY user_id, artist_id ORDER BY seen) = 1

SELECT user_id, artist_id, genre, min([seen, pos]) AS appearance
FROM (SELECT *, unnest(entry.genres) AS genre, generate_subscripts(entry.genres, 1) AS pos
    FROM {favourite_artist_entries})
WHERE genre IS NOT NULL
GROUP BY ALL

WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, genre ORDER BY page_offset NULLS LAST, page_id, pos)::INT
        AS hit_number
    FROM {track_entries} JOIN {user_search_genres} USING (user_id, genre)
    WHERE endpoint = 'search'
)
SELECT user_id, track_id, genre, hit_number, entry, count(*) OVER (PARTITION BY user_id, track_id) AS hits
FROM numbered
WHERE hit_number <= 50
QUALIFY row_number() OVER (PARTITION BY user_id, track_id ORDER BY rank DESC, hit_number DESC) = 1

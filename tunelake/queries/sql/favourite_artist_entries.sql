SELECT user_id, entry.id AS artist_id, entry, row_number() OVER (ORDER BY precedence, page_id, pos) AS seen
FROM (
    SELECT user_id, page_id, unnest(artists) AS entry, generate_subscripts(artists, 1) AS pos,
        CASE WHEN endpoint = 'followed_artists' THEN 3 WHEN time_range = 'short_term' THEN 1 ELSE 2 END AS precedence
    FROM source_pages
    WHERE endpoint = 'followed_artists' OR (endpoint = 'top_artists' AND time_range IN ('short_term', 'medium_term'))
)
WHERE entry.id <> ''

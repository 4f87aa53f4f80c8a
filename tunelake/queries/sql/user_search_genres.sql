SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INT AS rank, genre,
    count(*) AS artist_count, 'derived' AS origin
FROM {user_artist_tags}
GROUP BY user_id, genre
QUALIFY rank <= 10
UNION ALL
SELECT user_id, unnest(range(1, 9))::INT,
    unnest(['pop', 'rock', 'hip-hop', 'electronic', 'jazz', 'r-n-b', 'country', 'classical']), 0, 'fallback'
FROM (SELECT user_id FROM source_pages EXCEPT SELECT user_id FROM {user_artist_tags})

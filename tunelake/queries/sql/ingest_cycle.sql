WITH at_hand AS (
    SELECT artist_id, name, popularity FROM {merged_user_artists}
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY user_id) = 1
), fetched AS (
    SELECT entry.id AS artist_id, entry.name AS name, entry.popularity AS popularity
    FROM (SELECT page_id, unnest(artists) AS entry, generate_subscripts(artists, 1) AS pos
        FROM source_pages WHERE endpoint = 'artists')
    QUALIFY row_number() OVER (PARTITION BY entry.id ORDER BY page_id, pos) = 1
)
SELECT 'tracks' AS dataset, track_id AS id, entry.name AS name, entry.popularity AS popularity FROM {new_track_records}
UNION ALL
SELECT 'audio_features', track_id, NULL, NULL FROM {resolve_provider_features} JOIN {new_track_records} USING (track_id)
UNION ALL
SELECT 'artists', artist_id, name, popularity
FROM (SELECT * FROM at_hand UNION ALL SELECT * FROM fetched ANTI JOIN at_hand USING (artist_id))
JOIN {artist_fetch_plan} USING (artist_id)
WHERE EXISTS (SELECT 1 FROM {new_track_records})

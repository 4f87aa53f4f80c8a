SELECT artist_id, bool_or(track_id IS NULL) AS at_hand, count(DISTINCT track_id) AS new_tracks
FROM (
    SELECT unnest(entry.artists).id AS artist_id, track_id FROM {new_track_records}
    UNION ALL SELECT artist_id, NULL FROM {merged_user_artists}
)
WHERE artist_id <> '' AND artist_id NOT IN (SELECT id FROM manifest_ids WHERE dataset = 'artists')
GROUP BY artist_id

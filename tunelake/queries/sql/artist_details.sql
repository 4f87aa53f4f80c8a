SELECT DISTINCT request_id, a.artist_id IS NOT NULL AS found, target_id AS artist_id, a.* EXCLUDE (artist_id)
FROM api_requests LEFT JOIN {dim_artists} a ON a.artist_id = target_id
WHERE endpoint = 'artists'

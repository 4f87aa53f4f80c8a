WITH lists AS (
    SELECT *, if(endpoint = 'followed_artists', endpoint, 'user_' || endpoint) AS data_type,
        if(endpoint = 'followed_artists', NULL, time_range) AS part,
        if(endpoint = 'top_tracks', list_count(tracks), list_count(artists)) AS record_count
    FROM source_pages
    WHERE endpoint IN ('top_tracks', 'top_artists', 'followed_artists')
)
SELECT page_id, user_id, data_type, if(NOT regexp_full_match(part, '[A-Za-z0-9_-]+'), 'rejected', 'written') AS status,
    if(status = 'written', concat_ws('/', data_type, part, fetched_at::DATE), NULL) AS folder, record_count
FROM lists
WHERE record_count > 0

WITH delivery AS (
    SELECT element ->> 'id' AS track_id, element ->> 'name' AS name, (element ->> 'popularity')::BIGINT AS popularity,
        (element ->> 'duration_ms')::BIGINT AS duration_ms, (element ->> 'explicit')::BOOLEAN AS explicit,
        nullif(element ->> '$.artists[0].id', '') AS primary_artist_id,
        element ->> '$.artists[0].name' AS primary_artist_name,
        element ->> '$.album.id' AS album_id, element ->> '$.album.name' AS album_name,
        CASE WHEN regexp_full_match(released, '[0-9]{4}(-[0-9]{2}){0,2}') AND released NOT LIKE '0000%'
            THEN try_cast(left(released || '-01-01', 10) AS DATE)::TIMESTAMP END AS release_date
    FROM (SELECT *, element ->> '$.album.release_date' AS released FROM {batch_elements})
    WHERE dataset = 'tracks' AND track_id <> '' AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_path, pos) = 1
)
SELECT *, if(track_id IN (SELECT track_id FROM {silver_tracks}), 'replaced', 'inserted') AS change_type FROM delivery
UNION ALL SELECT *, 'kept' FROM {silver_tracks} ANTI JOIN delivery USING (track_id)

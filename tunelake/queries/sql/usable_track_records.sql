SELECT file_path, pos, landed_at, id AS track_id, name, popularity, duration_ms, explicit,
    nullif(artists[1].id, '') AS primary_artist_id, artists[1].name AS primary_artist_name,
    album.id AS album_id, album.name AS album_name,
    CASE WHEN regexp_full_match(album.release_date, '[0-9]{4}(-[0-9]{2}){0,2}') AND album.release_date NOT LIKE '0000%'
        THEN try_cast(left(album.release_date || '-01-01', 10) AS DATE)::TIMESTAMP END AS release_date
FROM bronze_tracks
WHERE id <> '' AND name IS NOT NULL

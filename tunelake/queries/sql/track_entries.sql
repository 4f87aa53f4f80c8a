SELECT *, entry.id AS track_id
FROM (SELECT * EXCLUDE (tracks, artists), unnest(tracks) AS entry, generate_subscripts(tracks, 1) AS pos
    FROM source_pages)
WHERE entry.id <> ''

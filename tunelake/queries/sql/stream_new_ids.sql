SELECT * FROM (
    SELECT 'tracks' AS dataset, unnest(tracks).id AS id FROM source_pages
    UNION SELECT 'artists', unnest(artists).id FROM source_pages
    UNION SELECT 'artists', unnest(entry.artists).id FROM (SELECT unnest(tracks) AS entry FROM source_pages)
)
WHERE id <> ''
EXCEPT SELECT dataset, id FROM manifest_ids

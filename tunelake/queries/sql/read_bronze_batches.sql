SELECT file_path, pos, dataset, coalesce(json_type(element), 'NULL') = 'NULL' AS is_null,
    element ->> 'id' AS id, element ->> 'name' AS name, (element ->> 'popularity')::BIGINT AS popularity,
    (element ->> 'tempo')::DOUBLE AS tempo, element ->> '$.album.id' AS album_id,
    (element ->> '$.followers.total')::BIGINT AS followers
FROM {batch_elements}

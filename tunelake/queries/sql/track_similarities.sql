SELECT a.track_id, b.track_id AS other_id,
    coalesce(list_dot_product(a.vector, b.vector) / nullif(a.size * b.size, 0), 0) AS similarity
FROM {track_vectors} a JOIN {track_vectors} b ON a.track_id <> b.track_id

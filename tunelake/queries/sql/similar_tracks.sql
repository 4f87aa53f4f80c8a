SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY round(similarity, 9) DESC, other_id)::INT AS rank,
    other_id AS similar_track_id, greatest(similarity, 0) AS score
FROM {track_similarities}
QUALIFY rank <= 10

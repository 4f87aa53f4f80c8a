SELECT *
FROM (SELECT track_id, feature, scaled FROM {feature_cells}) PIVOT (first(scaled) FOR feature IN (
        'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness', 'acousticness',
        'instrumentalness', 'liveness', 'valence', 'tempo', 'genre_pop', 'genre_rock', 'genre_hip_hop',
        'genre_electronic', 'genre_jazz', 'genre_r_n_b', 'genre_country', 'genre_classical', 'genre_other',
        'genre_unknown', 'composite_popularity'))

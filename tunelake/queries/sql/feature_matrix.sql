SELECT track_id,
    coalesce(danceability, 0)::DOUBLE AS danceability,
    coalesce(energy, 0)::DOUBLE AS energy,
    coalesce(key, 0)::DOUBLE AS key,
    coalesce(loudness, 0)::DOUBLE AS loudness,
    coalesce(mode, 0)::DOUBLE AS mode,
    coalesce(speechiness, 0)::DOUBLE AS speechiness,
    coalesce(acousticness, 0)::DOUBLE AS acousticness,
    coalesce(instrumentalness, 0)::DOUBLE AS instrumentalness,
    coalesce(liveness, 0)::DOUBLE AS liveness,
    coalesce(valence, 0)::DOUBLE AS valence,
    coalesce(tempo, 0)::DOUBLE AS tempo,
    (primary_genre = 'pop')::DOUBLE AS genre_pop,
    (primary_genre = 'rock')::DOUBLE AS genre_rock,
    (primary_genre = 'hip-hop')::DOUBLE AS genre_hip_hop,
    (primary_genre = 'electronic')::DOUBLE AS genre_electronic,
    (primary_genre = 'jazz')::DOUBLE AS genre_jazz,
    (primary_genre = 'r-n-b')::DOUBLE AS genre_r_n_b,
    (primary_genre = 'country')::DOUBLE AS genre_country,
    (primary_genre = 'classical')::DOUBLE AS genre_classical,
    (primary_genre = 'other')::DOUBLE AS genre_other,
    (primary_genre = 'unknown')::DOUBLE AS genre_unknown,
    composite_popularity
FROM {fact_audio_features} JOIN {dim_tracks} USING (track_id)

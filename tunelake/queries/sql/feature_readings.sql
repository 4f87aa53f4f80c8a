SELECT track_id, feature, reading
FROM {fact_audio_features} UNPIVOT (reading FOR feature IN (
        danceability, energy, valence, tempo, key, loudness, time_signature, speechiness, acousticness,
        instrumentalness, liveness))

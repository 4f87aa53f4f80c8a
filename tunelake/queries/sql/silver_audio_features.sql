SELECT id AS track_id,
    CASE WHEN NOT isnan(danceability) THEN least(1, greatest(0, danceability)) END AS danceability,
    CASE WHEN NOT isnan(energy) THEN least(1, greatest(0, energy)) END AS energy,
    CASE WHEN NOT isnan(valence) THEN least(1, greatest(0, valence)) END AS valence,
    CASE WHEN NOT isnan(tempo) THEN least(1, greatest(0, (tempo - 50) / 200)) END AS tempo,
    CASE WHEN NOT isnan(key) THEN least(1, greatest(0, (key - 0) / 11)) END AS key,
    CASE WHEN NOT isnan(loudness) THEN least(1, greatest(0, (loudness + 60) / 60)) END AS loudness,
    CASE WHEN NOT isnan(time_signature) THEN least(1, greatest(0, (time_signature - 3) / 4)) END AS time_signature,
    CASE WHEN NOT isnan(speechiness) THEN least(1, greatest(0, speechiness)) END AS speechiness,
    CASE WHEN NOT isnan(acousticness) THEN least(1, greatest(0, acousticness)) END AS acousticness,
    CASE WHEN NOT isnan(instrumentalness) THEN least(1, greatest(0, instrumentalness)) END AS instrumentalness,
    CASE WHEN NOT isnan(liveness) THEN least(1, greatest(0, liveness)) END AS liveness,
    mode, duration_ms
FROM {kept_feature_records}

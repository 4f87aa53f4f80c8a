WITH cells AS (
    SELECT feature, reading
    FROM {kept_feature_records} UNPIVOT (reading FOR feature IN (
        danceability, energy, valence, tempo, key, loudness, time_signature, speechiness, acousticness,
        instrumentalness, liveness))
    WHERE NOT isnan(reading)
)
SELECT feature, low, high, (SELECT count(*) FROM {kept_feature_records}) - count(reading) AS missing,
    count(*) FILTER (reading < low) AS below, count(*) FILTER (reading > high) AS above,
    count(*) FILTER (reading BETWEEN low AND high) AS in_range
FROM {measure_bounds} LEFT JOIN cells USING (feature)
GROUP BY feature, low, high

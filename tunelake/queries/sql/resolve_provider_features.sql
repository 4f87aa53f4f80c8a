WITH links AS (
    SELECT string_split(href, '/')[-1] AS track_id, arg_max(provider_id, response_id) AS provider_id
    FROM provider_responses
    WHERE endpoint = 'lookup' AND provider_id <> ''
    GROUP BY 1
), answers AS (
    SELECT * FROM provider_responses
    WHERE endpoint = 'features'
    QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY response_id DESC) = 1
)
SELECT track_id, provider_id,
    if(isnan(danceability), NULL, danceability) AS danceability,
    if(isnan(energy), NULL, energy) AS energy,
    if(isnan(key), NULL, key) AS key,
    if(isnan(loudness), NULL, loudness) AS loudness,
    mode,
    if(isnan(speechiness), NULL, speechiness) AS speechiness,
    if(isnan(acousticness), NULL, acousticness) AS acousticness,
    if(isnan(instrumentalness), NULL, instrumentalness) AS instrumentalness,
    if(isnan(liveness), NULL, liveness) AS liveness,
    if(isnan(valence), NULL, valence) AS valence,
    if(isnan(tempo), NULL, tempo) AS tempo
FROM links JOIN answers USING (provider_id)
WHERE track_id <> ''

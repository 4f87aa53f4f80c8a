SELECT *
FROM bronze_audio_features
WHERE id <> '' AND NOT isnan(danceability) AND NOT isnan(energy) AND NOT isnan(tempo)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, pos) = 1

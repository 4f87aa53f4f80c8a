WITH links AS (
    SELECT 'track_to_artist' AS link, primary_artist_id AS id,
        primary_artist_id IN (SELECT artist_id FROM {dim_artists}) IS TRUE AS matched
    FROM {dim_tracks}
    UNION ALL SELECT 'fact_to_artist', primary_artist_id,
        primary_artist_id IN (SELECT artist_id FROM {dim_artists}) IS TRUE
    FROM {fact_audio_features}
    UNION ALL SELECT 'features_to_track', track_id, track_id IN (SELECT track_id FROM {dim_tracks}) IS TRUE
    FROM {silver_audio_features}
    UNION ALL SELECT 'play_to_track', track_id, track_id IN (SELECT track_id FROM {dim_tracks}) IS TRUE
    FROM listening_history
)
SELECT link, count(matched) AS row_count, count(matched) - count(id) AS null_keys,
    count(*) FILTER (matched) AS matched_rows, count(id) FILTER (NOT matched) AS orphan_rows,
    count(DISTINCT id) FILTER (NOT matched) AS orphan_keys
FROM (VALUES ('track_to_artist'), ('fact_to_artist'), ('features_to_track'), ('play_to_track')) AS kinds(link)
LEFT JOIN links USING (link)
GROUP BY link

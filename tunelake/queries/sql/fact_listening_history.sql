SELECT user_id, track_id, played_at, context_type, ms_played
FROM listening_history
WHERE played_at IS NOT NULL AND ms_played >= 0 AND track_id IN (SELECT track_id FROM {silver_tracks})
QUALIFY row_number() OVER (
    PARTITION BY user_id, track_id, played_at ORDER BY landed_at DESC, ms_played DESC, context_type NULLS LAST) = 1

SELECT user_id, track_id, origin, entry,
    track_id NOT IN (SELECT id FROM manifest_ids WHERE dataset = 'tracks') AS is_new
FROM (
    SELECT user_id, track_id, 'search' AS origin, entry, [0, 0, 0] AS precedence FROM {winning_search_hits}
    UNION ALL
    SELECT user_id, track_id, time_range, entry, [if(time_range = 'short_term', 1, 2), page_id, pos]
    FROM {track_entries}
    WHERE endpoint = 'top_tracks' AND time_range IN ('short_term', 'medium_term')
)
QUALIFY row_number() OVER (PARTITION BY user_id, track_id ORDER BY precedence) = 1

SELECT track_id, arg_min(entry, user_id) AS entry FROM {candidate_records} WHERE is_new GROUP BY track_id

SELECT user_id, track_id, origin, entry.name AS name, entry.popularity AS popularity, is_new FROM {candidate_records}

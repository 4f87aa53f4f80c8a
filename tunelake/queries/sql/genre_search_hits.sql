SELECT user_id, track_id, genre, hit_number, entry.name AS name, entry.popularity AS popularity, hits
FROM {winning_search_hits}

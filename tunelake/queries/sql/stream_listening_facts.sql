SELECT p.*, primary_artist_id, primary_genre FROM {fact_listening_history} p JOIN {dim_tracks} USING (track_id)

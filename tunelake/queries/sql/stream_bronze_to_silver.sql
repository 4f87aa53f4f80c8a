SELECT * FROM {silver_tracks}

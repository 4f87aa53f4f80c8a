SELECT * EXCLUDE (has_track) FROM {fact_audio_features_with_orphans} WHERE has_track

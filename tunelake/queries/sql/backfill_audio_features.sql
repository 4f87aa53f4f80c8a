SELECT * EXCLUDE (provider_id)
FROM {resolve_provider_features}
WHERE track_id IN (SELECT id FROM manifest_ids WHERE dataset = 'tracks' EXCEPT SELECT id FROM bronze_audio_features)

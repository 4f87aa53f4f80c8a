SELECT * EXCLUDE (file_path, pos, landed_at)
FROM {usable_track_records}
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_path, pos) = 1

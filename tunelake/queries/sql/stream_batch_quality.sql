SELECT date_trunc('hour', landed_at) AS landed_hour, count(*) AS records,
    count(*) FILTER (coalesce(id, '') = '') AS no_id, count(*) FILTER (id <> '' AND NOT complete) AS incomplete,
    (no_id + incomplete) / records AS drop_rate
FROM {landed_records}
WHERE dataset = 'audio_features'
GROUP BY 1

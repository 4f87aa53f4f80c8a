SELECT request_id, feature, avg(scaled) AS mean_value, count(*)::INT AS known_seeds
FROM (SELECT request_id, unnest(string_split(seeds, ',')) AS track_id FROM {parse_recommendation_requests})
JOIN {feature_cells} USING (track_id)
GROUP BY ALL

WITH landed AS (
    SELECT dataset, id, min(landed_at) AS first_landed_at
    FROM {landed_records}
    WHERE dataset <> 'audio_features' AND id <> ''
    GROUP BY ALL
)
SELECT dataset, id,
    CASE WHEN m.added_at IS NULL THEN 'added' WHEN first_landed_at IS NULL THEN 'not_landed' ELSE 'known' END AS status,
    coalesce(m.added_at, first_landed_at) AS added_at
FROM manifest_ids m FULL JOIN landed USING (dataset, id)

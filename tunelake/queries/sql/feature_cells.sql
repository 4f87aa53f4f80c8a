SELECT track_id, feature, raw,
    if(min(raw) OVER each_feature = max(raw) OVER each_feature, 0,
        (raw - avg(raw) OVER each_feature) / stddev_pop(raw) OVER each_feature) AS scaled
FROM {feature_matrix} UNPIVOT (raw FOR feature IN (COLUMNS(* EXCLUDE (track_id))))
WINDOW each_feature AS (PARTITION BY feature)

WITH checked AS (
    SELECT DISTINCT request_id, target_id AS user_id, coalesce(r.n, 10) AS n,
        CASE WHEN coalesce(target_id, '') = '' THEN 'bad_user' WHEN r.n NOT BETWEEN 1 AND 100 THEN 'bad_n'
            WHEN NOT regexp_full_match(liked_track_ids, '([A-Za-z0-9]{22}(,[A-Za-z0-9]{22})*)?') THEN 'bad_ids'
            ELSE 'accepted' END AS status,
        if(status = 'accepted', regexp_extract_all(coalesce(liked_track_ids, ''), '[^,]+')[1:5], NULL) AS liked
    FROM api_requests r
    WHERE endpoint = 'recommendations'
)
SELECT * EXCLUDE (liked), if(liked = [], '', array_to_string(liked, ',')) AS seeds, len(liked)::INT AS seed_count
FROM checked

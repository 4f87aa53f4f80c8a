WITH kept AS (
    SELECT id, name, popularity, followers.total AS followers, coalesce(array_to_string(genres, ','), '') AS tags
    FROM bronze_artists
    WHERE id <> '' AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, pos) = 1
)
SELECT id AS artist_id, name, popularity, followers, tags AS genres,
    -- Broad categories in order of precedence, with the substrings that mark them.
    CASE WHEN regexp_matches(lower(tags), 'hip-hop|hip hop|rap|drill|grime') THEN 'hip-hop'
        WHEN regexp_matches(lower(tags), 'electro|edm|house|techno|dubstep|trance|synth') THEN 'electronic'
        WHEN regexp_matches(lower(tags), 'jazz|bebop|swing|blues') THEN 'jazz'
        WHEN regexp_matches(lower(tags), 'r&b|rnb|soul|funk') THEN 'r-n-b'
        WHEN regexp_matches(lower(tags), 'country|bluegrass|americana') THEN 'country'
        WHEN regexp_matches(lower(tags), 'classical|orchestra|symphony|chamber|opera|baroque') THEN 'classical'
        WHEN regexp_matches(lower(tags), 'latin|reggaeton|salsa|cumbia|bossa nova') THEN 'latin'
        WHEN regexp_matches(lower(tags), 'folk|singer-songwriter') THEN 'folk'
        WHEN regexp_matches(lower(tags), 'rock|metal|punk|grunge|alternative') THEN 'rock'
        WHEN regexp_matches(lower(tags), 'pop') THEN 'pop'
        ELSE 'other' END AS primary_genre
FROM kept

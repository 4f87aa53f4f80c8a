SELECT row_number() OVER (ORDER BY count(DISTINCT artist_id) DESC, genre)::INT AS rank, genre,
    count(DISTINCT artist_id) AS artist_count, count(DISTINCT user_id) AS user_count
FROM {user_artist_tags}
GROUP BY genre
QUALIFY rank <= 10

SELECT artist_id, name AS artist_name, try_cast(popularity AS INT) AS popularity, followers, genres, primary_genre
FROM {silver_artists}

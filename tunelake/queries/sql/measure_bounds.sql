SELECT feature, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES
    ('danceability', 0, 1),
    ('energy', 0, 1),
    ('valence', 0, 1),
    ('tempo', 50, 250),
    ('key', 0, 11),
    ('loudness', -60, 0),
    ('time_signature', 3, 7),
    ('speechiness', 0, 1),
    ('acousticness', 0, 1),
    ('instrumentalness', 0, 1),
    ('liveness', 0, 1)
) AS bounds(feature, low, high)

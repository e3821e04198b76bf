WITH points AS (
    SELECT DISTINCT id, country, state, city, valid_latitude, valid_longitude
    FROM {{located}}
    WHERE city <> ''
),
centred AS (
    SELECT *, quantile_disc(valid_latitude, 0.5) OVER town AS latitude,
           quantile_disc(valid_longitude, 0.5) OVER town AS longitude
    FROM points
    WINDOW town AS (PARTITION BY country, state, city)
    QUALIFY count(*) OVER town >= 5
)
SELECT * EXCLUDE (latitude, longitude),
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(latitude - valid_latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(valid_latitude))
             * pow(sin(radians(longitude - valid_longitude) / 2), 2)
       ))) AS distance_km
FROM centred
WHERE distance_km > 50

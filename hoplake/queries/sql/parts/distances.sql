-- The distance between any two ids whose latitudes are within about 11 km of each other.
SELECT a.id, b.id AS other_id,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS distance_km
FROM {{positions}} AS a
JOIN {{positions}} AS b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
WHERE a.id <> b.id

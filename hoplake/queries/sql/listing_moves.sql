WITH per_load AS (
    SELECT id, ingestion_timestamp, valid_latitude AS north, valid_longitude AS east, city
    FROM {{cleaned_bronze}}
    WHERE valid_latitude BETWEEN -90 AND 90 AND valid_longitude BETWEEN -180 AND 180
      AND NOT (valid_latitude = 0 AND valid_longitude = 0)
    QUALIFY row_number() OVER (
        PARTITION BY id, ingestion_timestamp ORDER BY north, east, city NULLS FIRST
    ) = 1
),
steps AS (
    SELECT *, lag(north) OVER in_order AS old_north, lag(east) OVER in_order AS old_east,
           lag(city) OVER in_order AS from_city
    FROM per_load
    WINDOW in_order AS (PARTITION BY id ORDER BY ingestion_timestamp)
)
SELECT id, ingestion_timestamp AS moved_at, from_city, city AS to_city,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(north - old_north) / 2), 2)
           + cos(radians(north)) * cos(radians(old_north))
             * pow(sin(radians(east - old_east) / 2), 2)
       ))) AS distance_km
FROM steps
WHERE old_north IS NOT NULL AND distance_km > 1

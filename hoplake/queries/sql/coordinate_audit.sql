SELECT country,
       CASE WHEN coalesce(trim(longitude, ' '), '') = '' OR coalesce(trim(latitude, ' '), '') = ''
            THEN 'missing'
            WHEN valid_longitude IS NULL OR valid_latitude IS NULL THEN 'unparsed'
            WHEN valid_longitude = 0 AND valid_latitude = 0 THEN 'zero'
            WHEN abs(valid_latitude) <= 90 AND abs(valid_longitude) <= 180 THEN 'ok'
            WHEN abs(valid_longitude) <= 90 AND abs(valid_latitude) <= 180 THEN 'swapped'
            ELSE 'out_of_range' END AS status,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country) * 100 AS pct_of_country
FROM silver_listings
GROUP BY country, status

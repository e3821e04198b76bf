WITH channels AS (
    SELECT country, brewery_type, trim(website_url, ' ') <> '' AS web,
           trim(phone, ' ') <> '' AS phone, trim(valid_address, ' ') <> '' AS post,
           valid_latitude IS NOT NULL AND valid_longitude IS NOT NULL AS mapped
    FROM silver_listings
)
SELECT country, brewery_type, count(*) AS breweries_qty,
       count(*) FILTER (web) AS with_website, count(*) FILTER (phone) AS with_phone,
       count(*) FILTER (post) AS with_address, count(*) FILTER (mapped) AS with_coordinates,
       count(*) FILTER (web AND phone AND post AND mapped) AS complete_rows,
       complete_rows / breweries_qty * 100 AS pct_complete
FROM channels
GROUP BY country, brewery_type

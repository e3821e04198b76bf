SELECT id, count(*) AS row_count,
       count(DISTINCT [name, brewery_type, address_1, address_2, address_3, city, state_province,
                       postal_code, country, longitude, latitude, phone, website_url, state,
                       street]) AS version_count,
       count(DISTINCT [country, state]) AS place_count,
       min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM silver_listings
GROUP BY id
HAVING count(*) > 1

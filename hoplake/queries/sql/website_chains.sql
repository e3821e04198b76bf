WITH hosts AS (
    SELECT *,
           lower(website_url).regexp_replace('^https?://', '').regexp_extract('^[^/?#:]*')
               .regexp_replace('^www\.', '') AS host
    FROM silver_listings
)
SELECT host, count(DISTINCT id) AS listings,
       count(DISTINCT [country, state, lower(city)]) AS cities, min(name) AS example_name
FROM hosts
WHERE regexp_full_match(host, '[a-z0-9-]+(\.[a-z0-9-]+)+')
GROUP BY host
HAVING listings >= 2 AND cities >= 2

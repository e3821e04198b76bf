SELECT count(*) AS total_breweries,
       (SELECT count(*) FROM (SELECT DISTINCT brewery_type FROM silver_listings)) AS brewery_types,
       count(*) FILTER (website_url <> '') AS with_website
FROM silver_listings

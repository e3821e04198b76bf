SELECT brewery_type, country, state, city, count(*) AS breweries_qty,
       DATE '2024-01-31' AS ingestion_date
FROM silver_listings
GROUP BY brewery_type, country, state, city

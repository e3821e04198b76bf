WITH raw AS (SELECT * FROM {{loaded_records}} WHERE ingestion_date >= DATE '2024-02-01')
SELECT brewery_type, country, state, city, count(*) AS breweries_qty,
       DATE '2024-02-01' AS ingestion_date
FROM {{cleaned_raw}}
GROUP BY brewery_type, country, state, city

SELECT brewery_type, country, state, city, count(*) AS breweries_qty, ingestion_date
FROM {{cleaned_bronze}}
GROUP BY ALL

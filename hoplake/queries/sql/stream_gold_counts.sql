SELECT ingestion_date, brewery_type, country, state, count(DISTINCT id) AS breweries_qty
FROM {{cleaned_bronze}}
GROUP BY ALL

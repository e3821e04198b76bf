SELECT ingestion_date, row_number() OVER by_date AS load_no,
       lag(ingestion_date) OVER by_date AS previous_date, count(*) OVER () AS loads
FROM (SELECT DISTINCT ingestion_date FROM bronze_listings)
WINDOW by_date AS (ORDER BY ingestion_date)

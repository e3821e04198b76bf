WITH fetched AS (SELECT ingestion_date, ingestion_timestamp, id FROM {{loaded_records}}),
layer AS (
    SELECT * FROM fetched
    UNION ALL
    SELECT ingestion_date, ingestion_timestamp, id
    FROM bronze_listings ANTI JOIN fetched USING (ingestion_date)
)
SELECT ingestion_date, ingestion_timestamp, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM layer
GROUP BY ALL

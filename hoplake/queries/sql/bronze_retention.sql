WITH judged AS (
    SELECT ingestion_date, ingestion_date < DATE '2024-01-17' AS expired,
           coalesce(id <> '', false)
               AND ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY id) AS is_last
    FROM bronze_listings
)
SELECT ingestion_date, count(*) AS rows_before, count(*) FILTER (NOT expired) AS kept_rows,
       count(*) FILTER (expired AND is_last) AS archived_rows,
       count(*) FILTER (expired AND NOT is_last) AS deleted_rows
FROM judged GROUP BY ingestion_date

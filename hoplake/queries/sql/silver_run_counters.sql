WITH fates AS (
    SELECT ingestion_date,
           CASE WHEN ingestion_date < DATE '2024-01-15' THEN 'too_old'
                WHEN coalesce(id, '') = '' THEN 'no_id'
                WHEN coalesce(name, '') = '' THEN 'no_name'
                ELSE 'kept' END AS fate
    FROM bronze_listings
)
SELECT ingestion_date, count(*) AS rows_in,
       count(*) FILTER (fate = 'too_old') AS too_old, count(*) FILTER (fate = 'no_id') AS no_id,
       count(*) FILTER (fate = 'no_name') AS no_name, count(*) FILTER (fate = 'kept') AS kept
FROM fates
GROUP BY ALL

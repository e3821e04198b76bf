WITH erased AS (
    SELECT DISTINCT lower(trim(id, ' ')) AS erased_id FROM bronze_listings
    WHERE ingestion_date = DATE '2024-01-31' AND brewery_type = 'closed' AND trim(id, ' ') <> ''
),
layers AS (
    SELECT 'bronze' AS layer, ingestion_date, NULL::VARCHAR AS country, NULL::VARCHAR AS state, id
    FROM bronze_listings
    UNION ALL
    SELECT unnest(['silver', 'gold']), NULL, country, state, id FROM {{stored_silver}}
)
SELECT layer, ingestion_date, country, state, count(*) AS rows_before,
       count(*) FILTER (erased_id IS NULL) AS rows_after
FROM layers LEFT JOIN erased ON erased_id = lower(trim(id, ' '))
GROUP BY ALL

WITH cleaned AS (SELECT * FROM {{cleaned_bronze}} WHERE ingestion_date >= DATE '2024-01-31'),
layer AS (
    SELECT * FROM cleaned
    UNION ALL
    SELECT * FROM {{stored_silver}} AS stored
    ANTI JOIN cleaned ON stored.country IS NOT DISTINCT FROM cleaned.country
                     AND stored.state IS NOT DISTINCT FROM cleaned.state
)
SELECT country, state, ingestion_date, count(*) AS row_count FROM layer GROUP BY ALL

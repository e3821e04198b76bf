WITH batches AS (SELECT 'silver' AS batch),
checked AS (SELECT *, 'silver' AS batch FROM silver_listings)
SELECT * EXCLUDE (batch), batch AS datalake_layer, DATE '2024-01-31' AS created_at
FROM {{standard_metrics}}

WITH checked AS (SELECT *, ingestion_timestamp AS batch FROM bronze_listings),
batches AS (SELECT DISTINCT batch FROM checked)
SELECT batch AS ingestion_timestamp, * EXCLUDE (batch) FROM {{standard_metrics}}

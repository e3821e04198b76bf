WITH checked AS (
    SELECT *, struct_pack(layer := 'bronze', day := ingestion_date) AS batch FROM bronze_listings
    UNION ALL BY NAME
    SELECT *, struct_pack(layer := 'silver', day := ingestion_date) AS batch FROM {{cleaned_bronze}}
),
batches AS (
    SELECT struct_pack(layer := unnest(['bronze', 'silver']), day := ingestion_date) AS batch
    FROM {{load_dates}}
)
SELECT * EXCLUDE (batch), batch.layer AS datalake_layer, batch.day AS created_at
FROM {{standard_metrics}}

SELECT * FROM {{cleaned_bronze}} WHERE ingestion_date >= DATE '2024-01-15'

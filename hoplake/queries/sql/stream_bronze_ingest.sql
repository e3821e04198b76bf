SELECT * EXCLUDE (run_id, page, fetched_at), fetched_at AS ingestion_timestamp,
       timezone('UTC', fetched_at)::DATE AS ingestion_date
FROM {{response_records}}

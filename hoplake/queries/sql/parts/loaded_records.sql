-- The records of each page's last usable response, stamped with their run's start.
SELECT records.*, max_records, started_at AS ingestion_timestamp,
       timezone('UTC', started_at)::DATE AS ingestion_date
FROM {{response_records}} AS records
JOIN fetch_runs USING (run_id)
WHERE fetch_id IN (
    SELECT max(fetch_id) FROM {{judged_responses}} WHERE objects IS NOT NULL GROUP BY run_id, page
)

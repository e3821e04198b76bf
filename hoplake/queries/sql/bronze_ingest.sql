SELECT * EXCLUDE (fetch_id, run_id, page, fetched_at, record_no, max_records)
FROM {{loaded_records}}

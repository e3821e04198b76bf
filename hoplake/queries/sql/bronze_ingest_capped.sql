WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page, record_no) AS place
    FROM {{loaded_records}}
)
SELECT run_id, place AS record_no, page, id, name, ingestion_date
FROM ranked
WHERE place <= coalesce(max_records, 1000)

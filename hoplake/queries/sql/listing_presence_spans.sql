WITH sightings AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY id ORDER BY load_no) AS span_no
    FROM (SELECT DISTINCT id, ingestion_date FROM bronze_listings WHERE id <> '')
    JOIN {{load_dates}} USING (ingestion_date)
)
SELECT id, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       count(*) AS load_count,
       coalesce(lead(min(load_no)) OVER in_time - 1, loads) - max(load_no) AS missed_after,
       lead(span_no) OVER in_time IS NOT NULL AS came_back
FROM sightings
GROUP BY id, span_no, loads
WINDOW in_time AS (PARTITION BY id ORDER BY span_no)

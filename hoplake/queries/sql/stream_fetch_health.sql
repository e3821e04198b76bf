WITH attempts AS (
    SELECT *, to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start,
           count(*) OVER (PARTITION BY run_id, window_start, page) AS attempts
    FROM listing_pages
)
SELECT run_id, window_start, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status = 429) AS throttled,
       count(DISTINCT page) AS pages, max(attempts) AS max_attempts
FROM attempts
GROUP BY ALL

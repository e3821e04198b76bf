WITH failures AS (
    SELECT *, floor(epoch(fetched_at)) - lag(floor(epoch(fetched_at))) OVER in_order AS gap
    FROM listing_pages
    WHERE http_status IS DISTINCT FROM 200
    WINDOW in_order AS (PARTITION BY run_id ORDER BY fetched_at, fetch_id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER in_order AS burst
    FROM failures
    WINDOW in_order AS (PARTITION BY run_id ORDER BY fetched_at, fetch_id)
)
SELECT run_id, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       count(*) AS failures, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS unanswered,
       min(page) AS first_page, max(page) AS last_page
FROM numbered
GROUP BY run_id, burst
HAVING count(*) >= 2

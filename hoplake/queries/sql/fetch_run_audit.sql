WITH outcomes AS (
    SELECT run_id, len(objects) AS records,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN objects IS NULL THEN 'malformed'
                WHEN fetch_id < max(fetch_id) FILTER (objects IS NOT NULL) OVER same_page
                THEN 'superseded'
                ELSE 'used' END AS outcome
    FROM {{judged_responses}}
    WINDOW same_page AS (PARTITION BY run_id, page)
)
SELECT run_id, count(outcome) AS responses,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'used') AS used,
       count(*) FILTER (outcome = 'used' AND records = 0) AS empty_pages,
       coalesce(sum(records) FILTER (outcome = 'used'), 0)::BIGINT AS records
FROM fetch_runs LEFT JOIN outcomes USING (run_id)
GROUP BY run_id

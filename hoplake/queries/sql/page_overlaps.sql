SELECT run_id, id, count(DISTINCT page) AS pages, min(page) AS first_page, max(page) AS last_page
FROM {{response_records}}
WHERE id <> '' AND fetch_id IN (
    SELECT max(fetch_id) FROM {{judged_responses}} WHERE objects IS NOT NULL GROUP BY run_id, page
)
GROUP BY run_id, id
HAVING pages > 1

WITH missing AS (
    SELECT run_id, unnest(generate_series(1, max(page))) AS page FROM listing_pages GROUP BY run_id
    EXCEPT
    SELECT run_id, page FROM {{judged_responses}} WHERE objects IS NOT NULL
),
ranges AS (
    SELECT *, page - row_number() OVER (PARTITION BY run_id ORDER BY page) AS range_no FROM missing
)
SELECT run_id, min(page)::INTEGER AS first_page, max(page)::INTEGER AS last_page,
       count(*) AS page_count
FROM ranges
GROUP BY run_id, range_no

SELECT * EXCLUDE (fetch_id, fetched_at)
FROM {{response_records}}
WHERE fetch_id IN (
    SELECT max(fetch_id) FROM listing_pages
    WHERE http_status = 200 AND body <> ''
    GROUP BY run_id, page
)

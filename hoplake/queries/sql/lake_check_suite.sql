WITH findings (table_name, metric, column_or_keys, invalid_count) AS (
    SELECT 'listing_pages', 'duplicates', 'run_id,page', count(*)
    FROM (SELECT 1 FROM listing_pages GROUP BY run_id, page HAVING count(*) > 1)
    UNION ALL SELECT 'listing_pages', 'NULLs', 'http_status', count(*) - count(http_status)
    FROM listing_pages
    UNION ALL SELECT 'listing_pages', 'NULLs', 'body', count(*) - count(body) FROM listing_pages
    UNION ALL SELECT 'listing_pages', 'orphans', 'run_id', count(run_id)
    FROM listing_pages ANTI JOIN fetch_runs USING (run_id)
    UNION ALL SELECT 'bronze_listings', 'duplicates', 'id,ingestion_timestamp', count(*)
    FROM (SELECT 1 FROM bronze_listings GROUP BY id, ingestion_timestamp HAVING count(*) > 1)
    UNION ALL SELECT 'bronze_listings', 'NULLs', 'id', count(*) - count(id) FROM bronze_listings
    UNION ALL SELECT 'bronze_listings', 'NULLs', 'name', count(*) - count(name) FROM bronze_listings
    UNION ALL SELECT 'bronze_listings', 'orphans', 'id', count(id)
    FROM bronze_listings ANTI JOIN silver_listings USING (id)
    UNION ALL SELECT 'match_reviews', 'duplicates', 'left_id,right_id', count(*)
    FROM (SELECT 1 FROM match_reviews GROUP BY left_id, right_id HAVING count(*) > 1)
    UNION ALL SELECT 'match_reviews', 'NULLs', NULL, NULL
    UNION ALL SELECT 'match_reviews', 'orphans', 'left_id', count(left_id)
    FROM match_reviews ANTI JOIN silver_listings ON left_id = id
    UNION ALL SELECT 'match_reviews', 'orphans', 'right_id', count(right_id)
    FROM match_reviews ANTI JOIN silver_listings ON right_id = id
    UNION ALL SELECT 'fetch_runs', 'duplicates', NULL, NULL
    UNION ALL SELECT 'fetch_runs', 'NULLs', 'max_records', count(*) - count(max_records)
    FROM fetch_runs
    UNION ALL SELECT 'fetch_runs', 'orphans', NULL, NULL
),
sizes (table_name, total_count) AS (
    SELECT 'listing_pages', count(*) FROM listing_pages
    UNION ALL SELECT 'bronze_listings', count(*) FROM bronze_listings
    UNION ALL SELECT 'match_reviews', count(*) FROM match_reviews
    UNION ALL SELECT 'fetch_runs', count(*) FROM fetch_runs
)
SELECT *, invalid_count / greatest(total_count, 1) * 100 AS pct_invalid,
       CASE WHEN invalid_count = 0 THEN 'passed' WHEN invalid_count > 0 THEN 'failed'
            ELSE 'skipped' END AS status
FROM findings JOIN sizes USING (table_name)

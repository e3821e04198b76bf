WITH copies AS (SELECT *, count(*) OVER (PARTITION BY ingestion_date, id) AS n FROM bronze_listings)
SELECT ingestion_date, count(*) AS row_count,
       count(*) FILTER (coalesce(id, '') = '' OR coalesce(name, '') = '') AS invalid_rows,
       count(DISTINCT id) FILTER (id <> '' AND n > 1) AS duplicate_ids,
       count(*) - count(brewery_type) AS null_types,
       greatest(invalid_rows, duplicate_ids, null_types) * 10 <= row_count AS published,
       CASE WHEN published THEN row_count ELSE 0 END AS published_rows
FROM copies
GROUP BY ingestion_date

WITH per_load AS (
    SELECT id, ingestion_timestamp,
           max(upper(replace(trim(brewery_type, ' '), 'ß', 'ss'))) AS to_type
    FROM bronze_listings
    WHERE id <> '' AND trim(brewery_type, ' ') <> ''
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(to_type) OVER (PARTITION BY id ORDER BY ingestion_timestamp) AS from_type
    FROM per_load
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS listings,
       max(ingestion_timestamp) AS last_change
FROM steps
WHERE from_type <> to_type
GROUP BY ALL

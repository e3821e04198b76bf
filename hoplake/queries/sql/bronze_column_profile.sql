WITH counted AS (
    SELECT column_name, value, trim(value, ' ') <> '' AS filled, count(*) AS n
    FROM {{raw_values}}
    GROUP BY ALL
),
fields AS (
    SELECT column_name FROM (DESCRIBE bronze_listings) WHERE column_name NOT LIKE 'ingestion%'
)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS blank_count,
       coalesce(sum(n) FILTER (filled), 0)::BIGINT AS filled_count,
       count(*) FILTER (filled) AS distinct_count,
       (max(length(value)) FILTER (filled))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (filled) AS top_value,
       coalesce(max(n) FILTER (filled), 0) AS top_count
FROM fields LEFT JOIN counted USING (column_name)
GROUP BY column_name

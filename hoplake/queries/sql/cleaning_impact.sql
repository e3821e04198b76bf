WITH kept AS (SELECT * FROM {{raw_values}} WHERE row_id <> '' AND row_name <> ''),
rewritten AS (
    SELECT unnest(['name', 'brewery_type', 'city', 'state_province', 'postal_code', 'country',
                   'phone', 'website_url', 'state', 'street']) AS column_name
)
SELECT column_name, count(row_id) AS kept_rows,
       count(*) FILTER (value <> trim(value, ' ')) AS trimmed,
       count(*) FILTER (value <> '' AND trim(value, ' ') = '') AS emptied,
       count(*) FILTER (
           column_name IN ('brewery_type', 'country', 'state') AND value <> upper(value)
       ) AS recased,
       count(row_id) FILTER (column_name IN ('country', 'state') AND value IS NULL) AS defaulted
FROM rewritten LEFT JOIN kept USING (column_name)
GROUP BY ALL

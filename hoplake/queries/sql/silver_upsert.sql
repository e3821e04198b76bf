WITH candidates AS (
    SELECT *, true AS is_stored FROM {{stored_silver}}
    UNION ALL
    SELECT *, false FROM {{cleaned_bronze}}
)
SELECT id, name, brewery_type, country, state, city, ingestion_timestamp,
       CASE WHEN is_stored THEN 'kept'
            WHEN id IN (SELECT id FROM silver_listings) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ingestion_timestamp DESC, is_stored DESC, name DESC, brewery_type DESC NULLS LAST,
             country DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST
) = 1

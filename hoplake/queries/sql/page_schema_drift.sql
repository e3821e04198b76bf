WITH records AS (
    SELECT run_id, unnest(objects) AS item,
           ['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city',
            'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone',
            'website_url', 'state', 'street'] AS declared
    FROM {{judged_responses}}
),
fields AS (SELECT *, unnest(list_distinct(json_keys(item) || declared)) AS field_name FROM records),
typed AS (
    SELECT run_id, field_name, list_contains(declared, field_name) AS in_schema,
           json_type(item, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM fields
)
SELECT run_id, field_name,
       CASE WHEN kind IS NULL THEN 'missing'
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       in_schema, count(*) AS record_count
FROM typed
GROUP BY ALL

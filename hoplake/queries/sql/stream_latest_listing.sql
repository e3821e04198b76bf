SELECT id, name, brewery_type, city, phone, website_url,
       min(ingestion_timestamp) OVER same_id AS first_seen,
       max(ingestion_timestamp) OVER same_id AS last_seen, count(*) OVER same_id AS times_seen
FROM {{cleaned_bronze}}
WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (
    same_id
    ORDER BY ingestion_timestamp DESC, name DESC, brewery_type DESC NULLS LAST,
             city DESC NULLS LAST, phone DESC NULLS LAST, website_url DESC NULLS LAST
) = 1

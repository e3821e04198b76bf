WITH RECURSIVE verdicts AS (
    SELECT least(left_id, right_id) AS a, greatest(left_id, right_id) AS b,
           arg_max(is_same, review_id) AS is_same
    FROM match_reviews
    WHERE is_same IS NOT NULL AND left_id <> right_id
      AND left_id IN (SELECT id FROM silver_listings)
      AND right_id IN (SELECT id FROM silver_listings)
    GROUP BY ALL
),
links AS (SELECT a, b FROM verdicts WHERE is_same UNION SELECT b, a FROM verdicts WHERE is_same),
reached AS (
    SELECT id, id AS other FROM silver_listings
    UNION
    SELECT id, b FROM reached JOIN links ON a = other
),
members AS (SELECT id, min(other) AS business_id FROM reached GROUP BY id),
listed AS (SELECT * FROM silver_listings JOIN members USING (id)),
elected AS (
    SELECT business_id, field, value
    FROM listed UNPIVOT (value FOR field IN (name, brewery_type, phone, website_url))
    WHERE value <> ''
    GROUP BY business_id, field, value
    QUALIFY row_number() OVER (
        PARTITION BY business_id, field
        ORDER BY count(DISTINCT id) DESC, max(ingestion_timestamp) DESC, value
    ) = 1
),
fields AS (
    SELECT business_id, min(value) FILTER (field = 'name') AS name,
           min(value) FILTER (field = 'brewery_type') AS brewery_type,
           min(value) FILTER (field = 'phone') AS phone,
           min(value) FILTER (field = 'website_url') AS website_url
    FROM elected GROUP BY business_id
),
towns AS (
    SELECT business_id, country, state, city FROM listed
    GROUP BY business_id, country, state, city
    QUALIFY row_number() OVER (
        PARTITION BY business_id
        ORDER BY coalesce(city, '') = '', count(DISTINCT id) DESC, max(ingestion_timestamp) DESC,
                 country NULLS FIRST, state NULLS FIRST, city NULLS FIRST
    ) = 1
),
disputes AS (
    SELECT x.business_id FROM verdicts JOIN members x ON x.id = a JOIN members y ON y.id = b
    WHERE NOT is_same AND x.business_id = y.business_id
),
sizes AS (
    SELECT business_id, count(*) AS id_count, business_id IN (FROM disputes) AS disputed
    FROM members GROUP BY business_id
)
SELECT * FROM sizes LEFT JOIN fields USING (business_id) JOIN towns USING (business_id)

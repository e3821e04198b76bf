WITH RECURSIVE normal AS (
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, country, state,
           lower(trim(city, ' ')) AS town, lower(trim(valid_address, ' ')) AS address
    FROM silver_listings
),
keyed AS (
    SELECT id, [digits] AS link FROM normal WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
    UNION
    SELECT id, [country, state, town, address] FROM normal
    WHERE country <> '' AND state <> '' AND town <> '' AND address <> ''
),
links AS (SELECT DISTINCT a.id, b.id AS other_id FROM keyed AS a JOIN keyed AS b USING (link)),
reached AS (
    SELECT id AS origin, id FROM silver_listings
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (id) WHERE origin < other_id
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id

WITH RECURSIVE near AS (SELECT id, other_id FROM {{distances}} WHERE distance_km <= 0.5),
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 3),
reached AS (
    SELECT id AS origin, id FROM cores
    UNION
    SELECT origin, other_id
    FROM reached JOIN cores USING (id) JOIN near USING (id)
),
districts AS (SELECT id, min(origin) AS district_id FROM reached GROUP BY id)
SELECT id,
       CASE WHEN id IN (SELECT id FROM cores) THEN 'core'
            WHEN district_id IS NOT NULL THEN 'edge'
            ELSE 'alone' END AS role,
       district_id, nullif(count(district_id) OVER (PARTITION BY district_id), 0) AS district_size
FROM {{positions}} LEFT JOIN districts USING (id)

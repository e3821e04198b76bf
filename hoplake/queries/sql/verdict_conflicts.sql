WITH RECURSIVE links AS (
    SELECT left_id AS id, right_id AS other_id FROM match_reviews WHERE is_same
    UNION
    SELECT right_id, left_id FROM match_reviews WHERE is_same
),
reached AS (
    SELECT id AS origin, id FROM links
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (id)
),
clusters AS (
    SELECT origin, min(id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY origin
)
SELECT review_id, left_id, right_id, cluster_id, cluster_size
FROM match_reviews
JOIN reached ON left_id = reached.origin AND right_id = reached.id
JOIN clusters ON left_id = clusters.origin
WHERE NOT is_same AND left_id <> right_id

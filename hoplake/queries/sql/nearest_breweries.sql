WITH nearest AS (
    SELECT id, other_id AS neighbour_id, distance_km
    FROM {{distances}}
    WHERE distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(distance_km, 9), other_id) = 1
)
SELECT id, neighbour_id, distance_km FROM {{positions}} LEFT JOIN nearest USING (id)

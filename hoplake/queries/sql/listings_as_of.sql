SELECT * FROM {{versions}}
WHERE valid_from <= TIMESTAMPTZ '2024-01-15 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC) = 1

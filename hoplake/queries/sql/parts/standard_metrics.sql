-- The standard checks on "checked", for each value of its column "batch" listed in "batches".
WITH counted AS (
    SELECT batch, count(checked.batch) AS total_count,
           count(id) AS id, count(name) AS name, count(country) AS country, count(state) AS state,
           count(brewery_type) AS brewery_type
    FROM batches LEFT JOIN checked USING (batch)
    GROUP BY batch
),
repeated AS (SELECT batch FROM checked GROUP BY batch, id HAVING count(*) > 1),
findings AS (
    SELECT batch, 'duplicates' AS metric, 'id' AS column_or_keys,
           (SELECT count(*) FROM repeated WHERE repeated.batch = counted.batch) AS invalid_count,
           total_count
    FROM counted
    UNION ALL
    SELECT batch, 'NULLs', field, total_count - filled, total_count
    FROM counted UNPIVOT (filled FOR field IN (id, name, country, state, brewery_type))
)
SELECT *, coalesce(invalid_count / nullif(total_count, 0) * 100, 0.0) AS pct_invalid FROM findings

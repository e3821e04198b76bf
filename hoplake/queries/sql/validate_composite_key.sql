WITH findings AS (
    SELECT 'duplicates' AS metric, 'l_orderkey,l_linenumber' AS column_or_keys,
           count(*) AS invalid_count
    FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)
    UNION ALL SELECT 'NULLs', 'l_partkey', count(*) - count(l_partkey) FROM lineitem
    UNION ALL SELECT 'NULLs', 'l_quantity', count(*) - count(l_quantity) FROM lineitem
    UNION ALL SELECT 'NULLs', 'l_returnflag', count(*) - count(l_returnflag) FROM lineitem
    UNION ALL SELECT 'NULLs', 'l_shipdate', count(*) - count(l_shipdate) FROM lineitem
)
SELECT *, coalesce(invalid_count / nullif(total_count, 0) * 100, 0.0) AS pct_invalid
FROM (SELECT *, (SELECT count(*) FROM lineitem) AS total_count FROM findings)

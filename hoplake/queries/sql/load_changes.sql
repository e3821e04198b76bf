WITH value_sets AS (
    SELECT ingestion_date, row_id AS id, column_no, column_name,
           list_sort(list(DISTINCT [value])) AS value_set
    FROM {{raw_values}}
    WHERE row_id <> ''
    GROUP BY ALL
),
steps AS (SELECT ingestion_date, previous_date FROM {{load_dates}} WHERE load_no > 1),
later AS (SELECT * FROM steps JOIN value_sets USING (ingestion_date)),
earlier AS (
    SELECT steps.*, value_sets.* EXCLUDE (ingestion_date)
    FROM steps JOIN value_sets ON value_sets.ingestion_date = previous_date
)
SELECT ingestion_date, previous_date, id,
       CASE WHEN count(earlier.value_set) = 0 THEN 'added'
            WHEN count(later.value_set) = 0 THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed'
            THEN string_agg(column_name, ',' ORDER BY column_no) END AS changed_fields
FROM later FULL JOIN earlier USING (ingestion_date, previous_date, id, column_no, column_name)
WHERE later.value_set IS DISTINCT FROM earlier.value_set
GROUP BY ingestion_date, previous_date, id

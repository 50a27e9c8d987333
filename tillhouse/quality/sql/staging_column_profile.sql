-- Each table gets one extra row without a load time, so that an empty table still shows its columns.
WITH cells AS (
    SELECT 'stg_sales' AS table_name, * FROM (FROM stg_sales UNION ALL BY NAME SELECT NULL AS loaded_at)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
    UNION ALL SELECT 'stg_churn', * FROM (FROM stg_churn UNION ALL BY NAME SELECT NULL AS loaded_at)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
    UNION ALL SELECT 'stg_ab_test', * FROM (FROM stg_ab_test UNION ALL BY NAME SELECT NULL AS loaded_at)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
)
SELECT table_name, column_name, count(loaded_at) AS row_count, count(loaded_at) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(DISTINCT nullif(value, '')) AS distinct_values, max(length(value))::INT AS max_length
FROM cells GROUP BY ALL

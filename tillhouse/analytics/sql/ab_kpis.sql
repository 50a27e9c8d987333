-- uses: named_exposures
SELECT *, conversions / nullif(test_users, 0) AS conversion_rate
FROM (
    SELECT experiment_name, count(DISTINCT user_id) AS test_users, count(*) FILTER (converted) AS conversions
    FROM named_exposures GROUP BY experiment_name
    UNION ALL SELECT NULL, count(DISTINCT user_id), count(*) FILTER (converted) FROM fact_ab_test
)

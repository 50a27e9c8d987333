SELECT check_name, observed::DECIMAL(22,2) AS observed, observed > floor_value AS passed
FROM (
    SELECT 'fact_sales: total revenue is positive', coalesce(sum(revenue), 0), 0 FROM fact_sales
    UNION ALL SELECT 'fact_ab_test: both arms occur', count(DISTINCT group_name), 1
        FROM fact_ab_test WHERE group_name IN ('control', 'treatment')
    UNION ALL SELECT 'fact_churn: both churn states occur', count(DISTINCT churn_flag), 1 FROM fact_churn
) found(check_name, observed, floor_value)

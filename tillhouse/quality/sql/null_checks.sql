SELECT check_name, issues, IF(issues = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'dim_customer: NULL region', count(*) - count(region) FROM dim_customer
    UNION ALL SELECT 'dim_customer: NULL income_band', count(*) - count(income_band) FROM dim_customer
    UNION ALL SELECT 'dim_product: NULL category', count(*) - count(category) FROM dim_product
    UNION ALL SELECT 'fact_sales: NULL revenue', count(*) - count(revenue) FROM fact_sales
    UNION ALL SELECT 'fact_sales: NULL quantity', count(*) - count(quantity) FROM fact_sales
    UNION ALL SELECT 'fact_churn: NULL total_spend', count(*) - count(total_spend) FROM fact_churn
    UNION ALL SELECT 'fact_ab_test: NULL experiment_id', count(*) - count(experiment_id) FROM fact_ab_test
) found(check_name, issues)

SELECT 'negative_revenue' AS rule, sale_id::VARCHAR AS record_key, 'fact_sales' AS table_name,
       revenue::VARCHAR AS bad_value
    FROM fact_sales WHERE revenue < 0
UNION ALL SELECT 'nonpositive_quantity', sale_id, 'fact_sales', quantity FROM fact_sales WHERE quantity < 1
UNION ALL SELECT 'churn_date_without_flag', customer_id, 'fact_churn', churn_date
    FROM fact_churn WHERE churn_date IS NOT NULL AND NOT churn_flag
UNION ALL SELECT 'invalid_group', ab_test_id, 'fact_ab_test', group_name
    FROM fact_ab_test WHERE group_name NOT IN ('control', 'treatment')
UNION ALL SELECT 'invalid_income_band', customer_id, 'dim_customer', income_band
    FROM dim_customer WHERE income_band NOT IN ('Low', 'Medium', 'High', 'Unknown')

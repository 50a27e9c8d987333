-- uses: orphan_key_details
SELECT table_name || ': orphan ' || column_name AS check_name, coalesce(sum(fact_rows), 0)::BIGINT AS issues,
       IF(issues = 0, 'PASS', 'FAIL') AS status
FROM (VALUES ('fact_sales', 'customer_id'), ('fact_sales', 'product_id'), ('fact_sales', 'date_key'),
             ('fact_churn', 'customer_id'), ('fact_churn', 'date_key'),
             ('fact_ab_test', 'user_id'), ('fact_ab_test', 'experiment_id')) checked(table_name, column_name)
LEFT JOIN orphan_key_details USING (table_name, column_name) GROUP BY check_name

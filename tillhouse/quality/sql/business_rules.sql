-- uses: business_rule_violations
SELECT check_name, count(record_key) AS issues, IF(issues = 0, 'PASS', 'FAIL') AS status
FROM (VALUES ('negative_revenue', 'fact_sales: negative revenue'),
             ('nonpositive_quantity', 'fact_sales: zero or negative quantity'),
             ('churn_date_without_flag', 'fact_churn: churn_date set but churn_flag=false'),
             ('invalid_group', 'fact_ab_test: invalid group_name value'),
             ('invalid_income_band', 'dim_customer: invalid income_band')) checked(rule, check_name)
LEFT JOIN business_rule_violations USING (rule) GROUP BY check_name

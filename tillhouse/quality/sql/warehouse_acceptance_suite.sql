-- uses: row_counts, orphan_checks, duplicate_checks, business_rules, sanity_checks
WITH subjects(phrase, subject) AS (
    VALUES ('revenue', 'fact_sales.revenue'), ('quantity', 'fact_sales.quantity'),
           ('churn_date', 'fact_churn.churn_date'), ('states', 'fact_churn.churn_flag'),
           ('fact_ab_test', 'fact_ab_test.group_name'), ('income_band', 'dim_customer.income_band')
)
SELECT 'rows' AS kind, table_name AS subject, row_count::DECIMAL(22,2) AS observed,
       row_count >= CASE table_name WHEN 'dim_date' THEN 4018 WHEN 'dim_channel' THEN 3 ELSE 1 END AS passed
    FROM row_counts
UNION ALL SELECT 'orphans', replace(check_name, ': orphan ', '.'), issues, issues = 0 FROM orphan_checks
UNION ALL SELECT 'rule', replace(check_name, ': duplicate ', '.'), issues, issues = 0 FROM duplicate_checks
UNION ALL SELECT 'rule', subject, issues, issues = 0 FROM business_rules JOIN subjects ON contains(check_name, phrase)
UNION ALL SELECT 'sanity', subject, observed, passed FROM sanity_checks JOIN subjects ON contains(check_name, phrase)

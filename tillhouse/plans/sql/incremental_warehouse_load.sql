-- uses: valid_sales, profiles, valid_exposures
WITH customers AS (
    SELECT customer_id FROM dim_customer UNION SELECT customer_id FROM valid_sales
    UNION SELECT customer_id FROM profiles WHERE ordered_on IS NOT NULL
), merged(table_name, is_new, is_updated, amount) AS (
    SELECT 'fact_sales', false, false, revenue FROM fact_sales
    UNION ALL SELECT 'fact_sales', true, false, revenue FROM valid_sales
    UNION ALL SELECT 'fact_ab_test', false, false, revenue FROM fact_ab_test
    UNION ALL SELECT 'fact_ab_test', true, false, revenue FROM valid_exposures JOIN customers ON user_id = customer_id
    UNION ALL SELECT 'fact_churn', total_spend IS NULL, total_spend + spend IS NOT NULL, coalesce(spend, total_spend)
        FROM profiles JOIN customers USING (customer_id) FULL JOIN fact_churn USING (customer_id)
    UNION ALL SELECT 'dim_customer', created_at IS NULL, created_at IS NOT NULL AND spend IS NOT NULL, NULL
        FROM customers LEFT JOIN dim_customer USING (customer_id) LEFT JOIN profiles USING (customer_id)
    UNION ALL SELECT 'dim_product', created_at IS NULL, false, NULL
        FROM dim_product FULL JOIN (SELECT DISTINCT product_id FROM valid_sales) USING (product_id)
    UNION ALL SELECT 'dim_channel', channel_id IS NULL, false, NULL
        FROM dim_channel FULL JOIN (SELECT DISTINCT channel FROM valid_sales) ON channel = channel_name
    UNION ALL SELECT 'dim_experiment', experiment_id IS NULL, false, NULL
        FROM dim_experiment FULL JOIN (SELECT DISTINCT experiment_name FROM valid_exposures) USING (experiment_name)
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (is_updated) AS updated, count(is_new) AS rows_after,
       IF(table_name LIKE 'fact%', coalesce(sum(amount), 0), NULL)::DECIMAL(22,2) AS total_amount
FROM unnest(['dim_customer', 'dim_product', 'dim_channel', 'dim_experiment', 'fact_sales', 'fact_churn',
             'fact_ab_test']) names(table_name)
LEFT JOIN merged USING (table_name) GROUP BY table_name

-- uses: dim_date, valid_sales, profiles, valid_exposures
WITH customers AS (
    SELECT customer_id FROM valid_sales UNION SELECT customer_id FROM profiles WHERE ordered_on IS NOT NULL
), sizes(table_name, row_count, total_amount) AS (
    SELECT 'fact_sales', count(*), coalesce(sum(revenue), 0) FROM valid_sales
    UNION ALL SELECT 'fact_churn', count(*), coalesce(sum(spend), 0) FROM profiles JOIN customers USING (customer_id)
    UNION ALL SELECT 'fact_ab_test', count(*), coalesce(sum(revenue), 0)
        FROM valid_exposures JOIN customers ON user_id = customer_id
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM customers
    UNION ALL SELECT 'dim_product', count(DISTINCT product_id), NULL FROM valid_sales
    UNION ALL SELECT 'dim_channel', 3 + count(DISTINCT channel), NULL
        FROM valid_sales WHERE channel NOT IN ('online', 'store', 'mobile')
    UNION ALL SELECT 'dim_experiment', count(DISTINCT experiment_name), NULL FROM valid_exposures
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
)
SELECT table_name, row_count, total_amount::DECIMAL(22,2) AS total_amount FROM sizes

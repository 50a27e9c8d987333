-- uses: dim_date
WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'fact_sales', 'customer_id', customer_id FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'fact_sales', 'product_id', product_id FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'fact_sales', 'channel_id', channel_id FROM fact_sales ANTI JOIN dim_channel USING (channel_id)
    UNION ALL SELECT 'fact_sales', 'date_key', date_key FROM fact_sales ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fact_churn', 'customer_id', customer_id FROM fact_churn ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'fact_churn', 'date_key', date_key FROM fact_churn ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fact_ab_test', 'user_id', user_id FROM fact_ab_test ANTI JOIN dim_customer ON user_id = customer_id
    UNION ALL SELECT 'fact_ab_test', 'date_key', date_key FROM fact_ab_test ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fact_ab_test', 'experiment_id', experiment_id
        FROM fact_ab_test ANTI JOIN dim_experiment USING (experiment_id)
)
SELECT *, count(*) AS fact_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL

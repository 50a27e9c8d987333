-- Every sale with what the slicers can ask of it, and whether its customer has churned.
-- uses: dim_date
SELECT fact_sales.*, full_date, channel_name, category, product_name, membership_status, income_band,
       customer_id IN (SELECT customer_id FROM fact_churn WHERE churn_flag) AS churned
FROM fact_sales LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_channel USING (channel_id)
LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_customer USING (customer_id)

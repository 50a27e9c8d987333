-- uses: dim_date
SELECT sale_id, full_date, coalesce(strftime(full_date, '%Y-%m'), 'unknown') AS sale_month, customer_id, region,
       income_band, membership_status, product_id, category, product_name, channel_name, quantity, revenue, cogs,
       gross_profit
FROM fact_sales LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_channel USING (channel_id)

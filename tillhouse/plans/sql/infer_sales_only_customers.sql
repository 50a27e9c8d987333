-- uses: valid_sales, profiles
SELECT customer_id, first(region ORDER BY order_date, region) AS region, 'Unknown' AS income_band,
       'Standard' AS membership_status, min(order_date) AS first_seen_date, max(order_date) AS last_purchase_date,
       false AS is_churned
FROM valid_sales ANTI JOIN dim_customer USING (customer_id) ANTI JOIN profiles USING (customer_id)
GROUP BY customer_id

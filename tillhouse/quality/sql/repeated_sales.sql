-- For a fact without order ids.
SELECT min(sale_id) AS first_sale_id, NULL::VARCHAR AS order_id, customer_id, product_id, date_key, count(*) AS copies,
       (sum(revenue) - revenue)::DECIMAL(22,2) AS surplus_revenue, 'suspected' AS finding
FROM fact_sales GROUP BY customer_id, product_id, date_key, channel_id, quantity, revenue, cogs, gross_profit
HAVING copies > 1

SELECT customer_id, num_orders AS reported_orders, total_spend AS reported_spend, count(sale_id) AS actual_orders,
       coalesce(sum(revenue), 0)::DECIMAL(22,2) AS actual_spend, (total_spend - actual_spend)::DECIMAL(22,2) AS spend_gap,
       CASE WHEN total_spend IS NULL THEN 'no_profile'
            WHEN spend_gap = 0 AND num_orders = actual_orders THEN 'match'
            WHEN actual_orders = 0 THEN 'no_sales' ELSE 'differs' END AS status
FROM fact_churn FULL JOIN fact_sales USING (customer_id) GROUP BY customer_id, num_orders, total_spend

SELECT category, product_name, count(*) AS sales_count, sum(revenue)::DECIMAL(22,2) AS total_revenue,
       sum(gross_profit)::DECIMAL(22,2) AS total_profit
FROM fact_sales JOIN dim_product USING (product_id) GROUP BY ALL ORDER BY 4 DESC, 1, 2 LIMIT 15

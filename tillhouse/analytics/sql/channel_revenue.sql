SELECT channel_name, count(*) AS num_sales, sum(revenue)::DECIMAL(22,2) AS total_revenue,
       round((total_revenue * 1000)::HUGEINT // num_sales * 0.001, 2)::DECIMAL(12,2) AS avg_order_revenue
FROM fact_sales JOIN dim_channel USING (channel_id) GROUP BY 1 ORDER BY 3 DESC, 1

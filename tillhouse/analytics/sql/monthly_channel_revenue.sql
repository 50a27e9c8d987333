-- Averages are cut to whole thousandths and then rounded, which is exact.
-- uses: dated_sales
SELECT year, month, month_name, channel_name, count(*) AS sales_count, sum(revenue)::DECIMAL(22,2) AS total_revenue,
       sum(gross_profit)::DECIMAL(22,2) AS total_profit,
       round((total_revenue * 1000)::HUGEINT // sales_count * 0.001, 2)::DECIMAL(12,2) AS avg_order_value
FROM dated_sales JOIN dim_channel USING (channel_id) GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 4

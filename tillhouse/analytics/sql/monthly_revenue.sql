-- uses: dated_sales
SELECT year, month, count(*) AS num_orders, sum(revenue)::DECIMAL(22,2) AS total_revenue,
       sum(gross_profit)::DECIMAL(22,2) AS total_gross_profit
FROM dated_sales GROUP BY ALL ORDER BY ALL

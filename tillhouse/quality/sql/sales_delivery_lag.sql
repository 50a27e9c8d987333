-- uses: valid_sales
SELECT channel, lag_days, count(*) AS num_sales, sum(revenue)::DECIMAL(22,2) AS total_revenue, share_arrived
FROM (
    SELECT channel, revenue, (loaded_at::DATE - order_date)::INT AS lag_days,
           cume_dist() OVER (PARTITION BY channel ORDER BY lag_days) AS share_arrived
    FROM valid_sales
) GROUP BY ALL

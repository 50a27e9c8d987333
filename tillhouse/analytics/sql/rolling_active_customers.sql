-- uses: dated_sales
WITH days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS today FROM dated_sales
)
SELECT today AS full_date, count(DISTINCT customer_id) FILTER (s.full_date = today) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (s.full_date > today - 7) AS buyers_7d,
       count(DISTINCT customer_id) AS buyers_28d, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue_28d
FROM days LEFT JOIN dated_sales s ON s.full_date BETWEEN today - 27 AND today GROUP BY today

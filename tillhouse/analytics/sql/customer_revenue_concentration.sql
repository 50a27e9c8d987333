WITH buyers AS (
    SELECT customer_id, sum(revenue)::DECIMAL(22,2) AS total_revenue FROM fact_sales GROUP BY 1 HAVING total_revenue > 0
), curve AS (
    SELECT *, rank() OVER falling AS revenue_rank, sum(total_revenue) OVER falling AS running,
           running - sum(total_revenue) OVER (PARTITION BY total_revenue) AS greater, sum(total_revenue) OVER () AS whole
    FROM buyers WINDOW falling AS (ORDER BY total_revenue DESC)
)
SELECT customer_id, total_revenue, revenue_rank, running::DECIMAL(22,2) AS cumulative_revenue,
       running::DOUBLE / whole AS cumulative_share,
       CASE WHEN greater < 0.8 * whole THEN 'A' WHEN greater < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM curve

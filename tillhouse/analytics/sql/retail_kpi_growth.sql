-- uses: dated_sales
WITH sales AS (
    SELECT * FROM dated_sales JOIN dim_product USING (product_id)
), grid AS (
    SELECT category,
           unnest((SELECT generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH) FROM sales))::DATE
               AS sale_month
    FROM (SELECT DISTINCT category FROM sales)
), monthly AS (
    SELECT category, sale_month, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue, sum(gross_profit) AS profit
    FROM grid LEFT JOIN sales USING (category, sale_month) GROUP BY ALL
)
SELECT m.category, m.sale_month, m.revenue, m.profit::DOUBLE / nullif(m.revenue, 0) AS margin,
       (sum(m.revenue) OVER (PARTITION BY m.category, year(m.sale_month) ORDER BY m.sale_month))::DECIMAL(22,2)
           AS ytd_revenue,
       (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0) AS mom_growth,
       (m.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0) AS yoy_growth,
       (rank() OVER (PARTITION BY m.sale_month ORDER BY m.revenue DESC))::INT AS revenue_rank
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.sale_month = m.sale_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category = m.category AND y.sale_month = m.sale_month - INTERVAL 1 YEAR

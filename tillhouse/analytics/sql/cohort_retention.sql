-- uses: dated_sales
WITH members AS (
    SELECT customer_id, min(sale_month) AS cohort_month, count(*) OVER (PARTITION BY min(sale_month)) AS cohort_size
    FROM dated_sales GROUP BY customer_id
)
SELECT cohort_month, datediff('month', cohort_month, sale_month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(revenue)::DECIMAL(22,2) AS total_revenue
FROM dated_sales JOIN members USING (customer_id) GROUP BY 1, 2, 3

-- uses: dated_sales
WITH months AS (
    SELECT unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE AS sale_month FROM dated_sales
), histories AS (
    SELECT list(DISTINCT sale_month) AS visits, min(sale_month) AS first_month FROM dated_sales GROUP BY customer_id
), states AS (
    SELECT sale_month, sale_month = first_month AS is_new, list_contains(visits, sale_month) AS is_active,
           list_contains(visits, (sale_month - INTERVAL 1 MONTH)::DATE) AS was_active
    FROM months JOIN histories ON first_month <= sale_month
)
SELECT sale_month, count(*) FILTER (is_active) AS active_customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       active_customers - new_customers - retained_customers AS returning_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM states GROUP BY sale_month

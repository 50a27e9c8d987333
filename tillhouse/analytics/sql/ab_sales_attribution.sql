-- uses: dated_sales, named_exposures, dim_date
WITH conversions AS (
    SELECT * FROM named_exposures JOIN dim_date USING (date_key) WHERE converted
), credited AS (
    SELECT s.*, experiment_name, group_name
    FROM dated_sales s LEFT JOIN conversions c ON user_id = customer_id AND s.full_date - c.full_date BETWEEN 0 AND 30
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY c.full_date DESC, ab_test_id DESC) = 1
)
SELECT experiment_name, group_name, count(*) AS num_sales, count(DISTINCT customer_id) AS buyers,
       sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(gross_profit)::DECIMAL(22,2) AS total_profit
FROM credited GROUP BY ALL

SELECT region, sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(22,2) AS revenue,
       sum(cogs)::DECIMAL(22,2) AS cogs, sum(gross_profit)::DECIMAL(22,2) AS gross_profit,
       sum(total_spend)::DECIMAL(22,2) AS total_spend, sum(num_orders)::BIGINT AS num_orders,
       avg(engagement_score) AS engagement_score, avg(satisfaction_score) AS satisfaction_score,
       sum(test_revenue)::DECIMAL(22,2) AS test_revenue
FROM (
    FROM fact_sales UNION ALL BY NAME FROM fact_churn
    UNION ALL BY NAME SELECT user_id AS customer_id, revenue AS test_revenue FROM fact_ab_test
) LEFT JOIN dim_customer USING (customer_id) GROUP BY region

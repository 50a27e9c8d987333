SELECT count(DISTINCT customer_id) AS total_customers, count(*) FILTER (churn_flag) AS churned_customers,
       count(*) FILTER (NOT churn_flag) AS active_customers, avg(churn_flag::INT) AS churn_rate,
       (SELECT coalesce(sum(revenue), 0)::DECIMAL(22,2) FROM fact_sales JOIN fact_churn c USING (customer_id)
        WHERE c.churn_flag) AS churned_revenue
FROM fact_churn

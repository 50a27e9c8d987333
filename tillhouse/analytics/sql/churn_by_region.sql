SELECT region, count(*) AS total_customers, count(*) FILTER (churn_flag) AS churned,
       round(churned * 100000 // total_customers * 0.001, 2)::DECIMAL(5,2) AS churn_rate_pct
FROM fact_churn JOIN dim_customer USING (customer_id) GROUP BY 1 ORDER BY 4 DESC, 1

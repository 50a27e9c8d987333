SELECT membership_status, count(*) AS customer_count,
       round(sum(churn_flag::INT) * 100000 // customer_count * 0.00001, 4)::DECIMAL(5,4) AS churn_rate,
       round((sum(total_spend) * 1000)::HUGEINT // customer_count * 0.001, 2)::DECIMAL(12,2) AS avg_total_spend
FROM fact_churn JOIN dim_customer USING (customer_id) GROUP BY 1 ORDER BY 3 DESC, 1

SELECT region, income_band, sum(total_spend)::DECIMAL(22,2) AS total_spend, avg(satisfaction_score) AS avg_satisfaction,
       count(*) AS customers, avg(churn_flag::INT) AS churn_rate
FROM fact_churn LEFT JOIN dim_customer USING (customer_id) GROUP BY ALL

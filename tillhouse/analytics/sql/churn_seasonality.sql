-- uses: dim_date
SELECT month, month_name, count(*) AS dated_customers, count(*) FILTER (churn_flag) AS churned_customers,
       avg(churn_flag::INT) AS churn_rate, churned_customers / (SELECT count(*) FROM fact_churn) AS population_rate
FROM fact_churn JOIN dim_date USING (date_key) GROUP BY 1, 2 ORDER BY 1

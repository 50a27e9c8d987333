-- uses: segmented_churn
SELECT attribute, segment, count(*) AS total_customers, count(*) FILTER (churn_flag) AS churned_customers,
       avg(churn_flag::INT) AS churn_rate
FROM segmented_churn GROUP BY ALL

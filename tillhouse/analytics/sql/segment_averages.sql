-- uses: segmented_churn
SELECT attribute, segment, count(*) AS customers, avg(num_orders) AS avg_orders, avg(total_spend) AS avg_spend,
       avg(satisfaction_score) AS avg_satisfaction, avg(engagement_score) AS avg_engagement
FROM segmented_churn GROUP BY ALL

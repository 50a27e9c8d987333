-- uses: profiles
SELECT customer_id, churned AS churn_flag, churned_on AS churn_date, strftime(churned_on, '%Y%m%d')::INT AS date_key,
       spend AS total_spend, orders AS num_orders, engagement AS engagement_score, satisfaction_score,
       annual_income_usd, ordered_on AS last_order_date, IF(f.churn_flag IS NULL, 'inserted', 'updated') AS action
FROM profiles LEFT JOIN fact_churn f USING (customer_id)
UNION ALL
SELECT *, 'kept' FROM fact_churn ANTI JOIN profiles USING (customer_id)

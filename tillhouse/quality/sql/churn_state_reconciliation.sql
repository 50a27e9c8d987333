SELECT customer_id, is_churned, churn_flag, churn_date, total_spend,
       CASE WHEN created_at IS NULL THEN 'not_in_dimension'
            WHEN is_churned AND total_spend IS NULL THEN 'not_in_fact'
            WHEN churn_flag > is_churned THEN 'churned_in_fact_only'
            WHEN churn_flag < is_churned THEN 'churned_in_dimension_only' END AS finding
FROM dim_customer FULL JOIN fact_churn USING (customer_id) WHERE finding IS NOT NULL

-- Each customer's valid row of their last delivery, and whether that delivery contradicts itself.
-- uses: screened_churn
WITH newest AS (
    SELECT DISTINCT customer_id, loaded_at, region, income_band, membership_status, spend, orders, ordered_on,
        engagement, churned_on, churn_flag IS NOT DISTINCT FROM '1' AS churned,
        [total_spend, num_orders, nullif(last_order_date, ''), nullif(days_since_last_order, ''),
         nullif(engagement_score, ''), nullif(churn_flag, ''), nullif(churn_date, '')] AS as_sent
    FROM screened_churn WHERE valid
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customer_id)
)
SELECT * EXCLUDE (as_sent), count(*) OVER (PARTITION BY customer_id) > 1 AS conflict
FROM newest QUALIFY row_number() OVER (PARTITION BY customer_id) = 1

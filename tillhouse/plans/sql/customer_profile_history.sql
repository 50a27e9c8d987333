-- uses: screened_churn, valid_sales
WITH observed AS (
    SELECT DISTINCT customer_id, loaded_at, region, income_band, membership_status,
           churn_flag IS NOT DISTINCT FROM '1' AS is_churned
    FROM screened_churn WHERE valid
), states AS (
    SELECT customer_id, NULL::TIMESTAMP AS valid_from, region, income_band, membership_status, is_churned
    FROM dim_customer
    UNION ALL (FROM observed QUALIFY count(*) OVER (PARTITION BY customer_id, loaded_at) = 1)
), changes AS (
    SELECT *, [region, income_band, membership_status, is_churned::VARCHAR] AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
), versions AS (
    SELECT customer_id, (row_number() OVER in_time)::INT AS version, region, income_band, membership_status,
           is_churned, valid_from, lead(valid_from) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT v.*, count(revenue) AS num_sales, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS total_revenue
FROM versions v LEFT JOIN valid_sales s ON s.customer_id = v.customer_id
    AND (version = 1 OR valid_from <= order_date) AND (valid_to IS NULL OR order_date < valid_to)
GROUP BY ALL

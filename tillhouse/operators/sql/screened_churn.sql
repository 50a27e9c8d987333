-- Every staged churn row with its typed values and whether it is valid.
SELECT *, coalesce(
    customer_id <> '' AND region <> ''
    AND income_band IN ('Low', 'Medium', 'High', 'Unknown') AND membership_status IN ('Standard', 'Premium')
    AND spend >= 0 AND orders IS NOT NULL
    AND (coalesce(last_order_date, '') = '' OR ordered_on IS NOT NULL)
    AND (coalesce(engagement_score, '') = '' OR engagement IS NOT NULL)
    AND (coalesce(churn_date, '') = '' OR year(churned_on) BETWEEN 2020 AND 2030), false) AS valid
FROM (
    SELECT *,
        TRY_CAST(regexp_extract(total_spend, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1) AS DECIMAL(18,3)) AS raw_spend,
        TRY_CAST(regexp_extract(engagement_score, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1) AS DECIMAL(18,3)) AS raw_score,
        TRY_CAST(round(raw_spend, 2) AS DECIMAL(12,2)) AS spend,
        TRY_CAST(round(raw_score, 2) AS DECIMAL(5,2)) AS engagement,
        TRY_CAST(regexp_extract(num_orders, '^ *([+-]?\d+) *$', 1) AS INT) AS orders,
        IF(last_order_date LIKE '%0000-%', NULL,
           TRY_CAST(regexp_extract(last_order_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)) AS ordered_on,
        IF(churn_date LIKE '%0000-%', NULL,
           TRY_CAST(regexp_extract(churn_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)) AS churned_on
    FROM stg_churn
)

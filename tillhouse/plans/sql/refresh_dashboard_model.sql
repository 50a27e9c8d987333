WITH facts AS (
    SELECT customer_id, churn_flag,
           (SELECT sum(revenue) FROM fact_sales s WHERE s.customer_id = c.customer_id AND churn_flag) AS lost
    FROM fact_churn c
), known AS (
    SELECT * FROM dim_customer LEFT JOIN facts USING (customer_id)
), selected(scope, region, membership_status, churn_flag, lost) AS (
    SELECT 'both', region, membership_status, churn_flag, lost FROM known
    UNION ALL SELECT 'region', region, NULL, churn_flag, lost FROM known
    UNION ALL SELECT 'membership', NULL, membership_status, churn_flag, lost FROM known
    UNION ALL SELECT 'all', NULL, NULL, churn_flag, lost FROM facts
    UNION ALL SELECT 'all', NULL, NULL, NULL, NULL
)
SELECT scope, region, membership_status, count(churn_flag) AS total_customers,
       count(*) FILTER (churn_flag) AS churned_customers, count(*) FILTER (NOT churn_flag) AS active_customers,
       avg(churn_flag::INT) AS churn_rate, coalesce(sum(lost), 0)::DECIMAL(22,2) AS churned_revenue
FROM selected GROUP BY ALL

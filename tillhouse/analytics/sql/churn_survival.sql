WITH ends AS (
    SELECT membership_status, first_seen_date, churn_flag AND churn_date <= DATE '2024-12-31' AS gone,
           IF(gone, churn_date, DATE '2024-12-31') AS ended,
           datediff('month', first_seen_date, ended)::INT AS tenure_months
    FROM dim_customer JOIN fact_churn USING (customer_id) WHERE gone IS NOT NULL AND ended >= first_seen_date
), steps AS (
    SELECT membership_status, tenure_months,
           (SELECT count(*) FROM ends o
            WHERE o.membership_status = e.membership_status AND o.tenure_months >= e.tenure_months) AS at_risk,
           count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM ends e GROUP BY membership_status, tenure_months
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY membership_status ORDER BY tenure_months) AS survival
FROM steps

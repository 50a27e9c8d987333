-- uses: dim_date
WITH tested AS (
    SELECT churn_flag, region IN ('Harrowmere', 'Upper Tarn') AS r, membership_status = 'Standard' AS m,
           income_band IN ('Low', 'Medium') AS i, year = 2024 AND month <= 6 AS d
    FROM fact_churn LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_date USING (date_key)
), selected AS (
    SELECT churn_flag, unnest(['none', IF(r, 'region', ''), IF(m, 'membership', ''), IF(i, 'income', ''),
                               IF(d, 'dates', ''), IF(r AND m AND i AND d, 'combined', '')]) AS selection
    FROM tested
)
SELECT selection, count(churn_flag) AS total_customers, count(*) FILTER (churn_flag) AS churned_customers,
       count(*) FILTER (NOT churn_flag) AS active_customers, avg(churn_flag::INT) AS churn_rate
FROM unnest(['none', 'region', 'membership', 'income', 'dates', 'combined']) saved(selection)
LEFT JOIN selected USING (selection) GROUP BY selection

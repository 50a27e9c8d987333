SELECT depth, IF(depth >= 1, region, NULL) AS region, IF(depth >= 2, membership_status, NULL) AS membership_status,
       IF(depth >= 3, income_band, NULL) AS income_band, count(*) AS total_customers,
       count(*) FILTER (churn_flag) AS churned_customers, avg(churn_flag::INT) AS churn_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM fact_churn LEFT JOIN dim_customer USING (customer_id))
GROUP BY 1, 2, 3, 4

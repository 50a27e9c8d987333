-- uses: named_exposures
WITH users AS (
    SELECT DISTINCT experiment_name, group_name, user_id, churn_flag,
           (SELECT sum(s.revenue) FROM fact_sales s WHERE s.customer_id = user_id) AS bought
    FROM named_exposures LEFT JOIN fact_churn ON user_id = customer_id WHERE in_control OR in_treatment
)
SELECT experiment_name, group_name, count(*) AS test_users, count(churn_flag) AS profiled_users,
       count(*) FILTER (churn_flag) AS churned_users, avg(churn_flag::INT) AS churn_rate,
       coalesce(sum(bought), 0)::DECIMAL(22,2) AS sales_revenue, sales_revenue::DOUBLE / test_users AS revenue_per_user
FROM users GROUP BY 1, 2

-- uses: dim_date
SELECT category, sum(revenue)::DECIMAL(22,2) AS total_revenue,
       count(DISTINCT customer_id) FILTER (churn_flag) AS churned_buyers,
       sum(IF(churn_flag, revenue, 0))::DECIMAL(22,2) AS churned_revenue,
       sum(IF(churn_flag AND full_date > churn_date, revenue, 0))::DECIMAL(22,2) AS revenue_after_churn,
       churned_revenue::DOUBLE / nullif(total_revenue, 0) AS churned_share
FROM fact_sales LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_product USING (product_id)
LEFT JOIN fact_churn USING (customer_id) GROUP BY category

-- uses: dim_date
WITH bought AS (
    SELECT customer_id, count(*) AS sales, sum(revenue) AS revenue, sum(gross_profit) AS profit,
           min(full_date) AS first_sale, max(full_date) AS last_sale
    FROM fact_sales LEFT JOIN dim_date USING (date_key) GROUP BY customer_id
), favourites AS (
    SELECT customer_id, category FROM fact_sales JOIN dim_product USING (product_id) GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(revenue) DESC, category) = 1
)
SELECT customer_id, region, membership_status, coalesce(sales, 0) AS num_sales,
       coalesce(revenue, 0)::DECIMAL(22,2) AS total_revenue, coalesce(profit, 0)::DECIMAL(22,2) AS total_profit,
       first_sale, last_sale, category AS top_category, churn_flag, engagement_score,
       (SELECT count(DISTINCT experiment_id) FROM fact_ab_test WHERE user_id = customer_id) AS experiments,
       (SELECT count(*) FROM fact_ab_test WHERE user_id = customer_id AND converted) AS conversions
FROM dim_customer LEFT JOIN bought USING (customer_id) LEFT JOIN favourites USING (customer_id)
LEFT JOIN fact_churn USING (customer_id)

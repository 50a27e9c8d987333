-- uses: dim_date
SELECT dim_date.*, count(sale_id) AS num_sales, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS total_revenue
FROM dim_date LEFT JOIN fact_sales USING (date_key) GROUP BY ALL

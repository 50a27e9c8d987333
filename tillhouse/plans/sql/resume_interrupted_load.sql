-- uses: screened_sales
WITH staged AS (
    SELECT *, date_trunc('month', loaded_at)::DATE AS batch_month, failed_columns = '' AS valid FROM screened_sales
), marked AS (
    SELECT *,
        valid AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
            AND batch_month = min(batch_month) OVER (PARTITION BY valid, customer_id) AS new_customer,
        valid AND product_id NOT IN (SELECT product_id FROM dim_product)
            AND batch_month = min(batch_month) OVER (PARTITION BY valid, product_id) AS new_product,
        valid AND channel NOT IN (SELECT channel_name FROM dim_channel)
            AND batch_month = min(batch_month) OVER (PARTITION BY valid, channel) AS new_channel
    FROM staged
)
SELECT batch_month, count(*) AS staged_rows, count(*) FILTER (NOT valid) AS rejected_rows,
    count(DISTINCT customer_id) FILTER (new_customer) AS new_customers,
    count(DISTINCT product_id) FILTER (new_product) AS new_products,
    count(DISTINCT channel) FILTER (new_channel) AS new_channels,
    ((SELECT count(*) FROM fact_sales) + sum(sum(valid::INT)) OVER so_far)::BIGINT AS fact_rows_after,
    ((SELECT coalesce(sum(revenue), 0) FROM fact_sales)
        + sum(sum(IF(valid, amount, 0))) OVER so_far)::DECIMAL(22,2) AS revenue_after
FROM marked GROUP BY batch_month WINDOW so_far AS (ORDER BY batch_month)

WITH keyed(entity, business_key, content) AS (
    SELECT 'order', [order_id], [customer_id, product_id, channel, order_date, category, product_name, region,
        quantity, unit_price, revenue, cost, gross_profit] FROM stg_sales WHERE order_id <> ''
    UNION ALL SELECT 'customer', [customer_id], [region, income_band, membership_status, total_spend, num_orders,
        last_order_date, days_since_last_order, engagement_score, churn_flag, churn_date]
        FROM stg_churn WHERE customer_id <> ''
    UNION ALL SELECT 'exposure', [user_id, experiment_name], [ab_group, converted, conversion_date, revenue,
        page_views, time_on_site_secs] FROM stg_ab_test WHERE user_id <> '' AND experiment_name <> ''
    UNION ALL SELECT 'product', [product_id], [category, product_name] FROM stg_sales WHERE product_id <> ''
), per_key AS (
    SELECT entity, count(*) AS copies, count(DISTINCT [coalesce(part, '') FOR part IN content]) AS versions
    FROM keyed GROUP BY entity, business_key
)
SELECT entity, count(copies) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(sum(copies) - count(copies), 0)::BIGINT AS surplus_rows, count(*) FILTER (versions > 1) AS conflicting_keys
FROM unnest(['order', 'customer', 'exposure', 'product']) entities(entity) LEFT JOIN per_key USING (entity)
GROUP BY entity

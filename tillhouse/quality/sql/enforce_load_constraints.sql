-- uses: screened_sales, screened_churn, screened_exposures
WITH counts AS (
    SELECT 'stg_sales' AS table_name,
        count(*) FILTER (greatest(length(order_id), length(customer_id), length(product_id), length(order_date),
                length(quantity), length(unit_price), length(revenue), length(cost), length(gross_profit)) > 20
            OR greatest(length(channel), length(category), length(region)) > 50
            OR length(product_name) > 100) AS "length",
        count(*) FILTER (('' IN (customer_id, product_id, channel, order_date, category, product_name, region,
            quantity, revenue, gross_profit)) IS NOT FALSE) AS not_null,
        count(*) FILTER (order_date <> '' AND (sold_on IS NULL OR year(sold_on) < 1)
            OR quantity <> '' AND units IS NULL OR revenue <> '' AND amount IS NULL
            OR cost <> '' AND cogs IS NULL OR gross_profit <> '' AND profit IS NULL) AS "type",
        count(*) FILTER (units < 1 OR amount < 0) AS "check",
        count(*) FILTER (year(sold_on) BETWEEN 1 AND 2019 OR year(sold_on) > 2030) AS foreign_key,
        NULL::BIGINT AS primary_key
    FROM screened_sales
    UNION ALL SELECT 'stg_churn',
        count(*) FILTER (greatest(length(customer_id), length(income_band), length(membership_status),
                length(total_spend), length(num_orders), length(last_order_date), length(days_since_last_order),
                length(engagement_score), length(churn_date)) > 20
            OR length(region) > 50 OR length(churn_flag) > 10),
        count(*) FILTER (('' IN (customer_id, region, income_band, membership_status, total_spend, num_orders))
            IS NOT FALSE),
        count(*) FILTER (total_spend <> '' AND spend IS NULL OR num_orders <> '' AND orders IS NULL
            OR last_order_date <> '' AND ordered_on IS NULL OR engagement_score <> '' AND engagement IS NULL
            OR churn_date <> '' AND churned_on IS NULL),
        count(*) FILTER (spend < 0 OR income_band NOT IN ('', 'Low', 'Medium', 'High', 'Unknown')
            OR membership_status NOT IN ('', 'Standard', 'Premium')),
        count(*) FILTER (year(churned_on) NOT BETWEEN 2020 AND 2030),
        count(*) FILTER (customer_id <> '' AND copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, loaded_at) AS copies FROM screened_churn)
    UNION ALL SELECT 'stg_ab_test',
        count(*) FILTER (greatest(length(user_id), length(ab_group), length(conversion_date), length(revenue),
                length(page_views), length(time_on_site_secs)) > 20
            OR length(experiment_name) > 100 OR length(converted) > 10),
        count(*) FILTER (('' IN (user_id, experiment_name, ab_group)) IS NOT FALSE),
        count(*) FILTER (conversion_date <> '' AND converted_on IS NULL OR revenue <> '' AND amount IS NULL),
        count(*) FILTER (ab_group NOT IN ('', 'control', 'treatment')),
        count(*) FILTER (year(converted_on) NOT BETWEEN 2020 AND 2030),
        NULL
    FROM screened_exposures
)
SELECT table_name, kind, violations, max(violations) OVER () = 0 AS load_allowed
FROM counts UNPIVOT (violations FOR kind IN (COLUMNS(* EXCLUDE (table_name))))

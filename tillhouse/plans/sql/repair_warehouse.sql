-- For tables whose keys are unique and whose required columns are filled.
-- uses: dim_date
WITH customers AS (
    SELECT *, length(customer_id) <= 20 AND coalesce(length(customer_name), 0) <= 255 AND length(region) <= 50 AS sound
    FROM dim_customer
), products AS (
    SELECT *, length(product_id) <= 50 AND length(category) <= 100 AND length(product_name) <= 255 AS sound
    FROM dim_product
), channels AS (
    SELECT *, length(channel_name) <= 50 AND count(*) OVER (PARTITION BY channel_name) = 1 AS sound FROM dim_channel
), experiments AS (
    SELECT *, length(experiment_name) <= 100 AND count(*) OVER (PARTITION BY experiment_name) = 1 AS sound
    FROM dim_experiment
), sales AS (
    SELECT *, length(customer_id) <= 20 AND quantity > 0 AND revenue >= 0
           AND date_key IN (SELECT date_key FROM dim_date)
           AND product_id IN (SELECT product_id FROM products WHERE sound)
           AND channel_id IN (SELECT channel_id FROM channels WHERE sound) AS sound
    FROM fact_sales
), added AS (
    SELECT customer_id FROM sales WHERE sound EXCEPT SELECT customer_id FROM customers WHERE sound
), known AS (
    SELECT customer_id FROM customers WHERE sound UNION FROM added
), fates(table_name, kept, changed, is_new, amount) AS (
    SELECT 'dim_customer', sound, income_band NOT IN ('Low', 'Medium', 'High', 'Unknown')
           OR membership_status NOT IN ('Standard', 'Premium'), false, NULL FROM customers
    UNION ALL SELECT 'dim_customer', true, false, true, NULL FROM added
    UNION ALL SELECT 'dim_product', sound, false, false, NULL FROM products
    UNION ALL SELECT 'dim_channel', sound, false, false, NULL FROM channels
    UNION ALL SELECT 'dim_experiment', sound, false, false, NULL FROM experiments
    UNION ALL SELECT 'fact_sales', sound, false, false, revenue FROM sales
    UNION ALL SELECT 'fact_churn', customer_id IN (FROM known) AND total_spend >= 0
           AND (date_key IS NULL OR date_key IN (SELECT date_key FROM dim_date)) AND (churn_flag OR churn_date IS NULL),
           false, false, total_spend FROM fact_churn
    UNION ALL SELECT 'fact_ab_test', user_id IN (FROM known) AND group_name IN ('control', 'treatment')
           AND (date_key IS NULL OR date_key IN (SELECT date_key FROM dim_date))
           AND (experiment_id IS NULL OR experiment_id IN (SELECT experiment_id FROM experiments WHERE sound)),
           false, false, revenue FROM fact_ab_test
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (kept AND changed) AS corrected,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT kept) AS quarantined,
       count(*) FILTER (kept) AS rows_after,
       IF(table_name LIKE 'fact%', coalesce(sum(amount) FILTER (kept), 0), NULL)::DECIMAL(22,2) AS amount_after,
       IF(table_name LIKE 'fact%', coalesce(sum(amount) FILTER (NOT kept), 0), NULL)::DECIMAL(22,2)
           AS amount_quarantined
FROM unnest(['dim_customer', 'dim_product', 'dim_channel', 'dim_experiment', 'fact_sales', 'fact_churn',
             'fact_ab_test']) names(table_name)
LEFT JOIN fates USING (table_name) GROUP BY table_name

-- uses: valid_sales, profiles
WITH bought AS (
    SELECT customer_id, min(order_date) AS earliest, max(order_date) AS latest FROM valid_sales GROUP BY customer_id
)
SELECT customer_id, customer_name, p.region, p.income_band, p.membership_status,
       coalesce(d.first_seen_date, earliest, ordered_on) AS first_seen_date, latest AS last_purchase_date,
       churned AS is_churned, IF(created_at IS NULL, 'inserted', 'updated') AS action
FROM profiles p LEFT JOIN dim_customer d USING (customer_id) LEFT JOIN bought USING (customer_id)
WHERE coalesce(d.first_seen_date, earliest, ordered_on) IS NOT NULL
UNION ALL
SELECT * EXCLUDE (created_at, updated_at), 'kept' FROM dim_customer ANTI JOIN profiles USING (customer_id)

SELECT customer_id, first_seen_date, datediff('month', first_seen_date, DATE '2025-01-01')::INT AS tenure_months
FROM dim_customer

SELECT check_name, issues, IF(issues = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'dim_customer: duplicate customer_id', count(*) FILTER (copies > 1)
        FROM (SELECT count(*) AS copies FROM dim_customer GROUP BY customer_id)
    UNION ALL SELECT 'dim_product: duplicate product_id', count(*) FILTER (copies > 1)
        FROM (SELECT count(*) AS copies FROM dim_product GROUP BY product_id)
) found(check_name, issues)

-- uses: dated_sales, valid_sales
SELECT sale_month, count(stored) AS orders_before, coalesce(sum(stored), 0)::DECIMAL(22,2) AS revenue_before,
       count(staged) AS orders_added, coalesce(sum(staged), 0)::DECIMAL(22,2) AS revenue_added,
       (revenue_before + revenue_added)::DECIMAL(22,2) AS revenue_after,
       CASE WHEN orders_before = 0 THEN 'new' WHEN orders_added = 0 THEN 'unchanged' ELSE 'restated' END AS status
FROM (
    SELECT sale_month, revenue AS stored, NULL AS staged FROM dated_sales
    UNION ALL SELECT date_trunc('month', order_date)::DATE, NULL, revenue FROM valid_sales
) GROUP BY sale_month

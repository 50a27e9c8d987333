-- uses: described_sales
WITH judged AS (
    SELECT *, channel_name IN ('online', 'mobile') AS a, category IN ('Cookware', 'Pantry') AS b,
           regexp_matches(product_name, 'Skillet|Poncho') AS c, membership_status = 'Premium' AS d,
           year(full_date) = 2024 AS e
    FROM described_sales
), selected AS (
    SELECT *, unnest(['none', IF(a, 'channel', NULL), IF(b, 'category', NULL), IF(c, 'product', NULL),
                      IF(d, 'customer', NULL), IF(e, 'dates', NULL),
                      IF(a AND b AND c AND d AND e, 'combined', NULL)]) AS selection
    FROM judged
)
SELECT selection, count(sale_id) AS num_sales, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue,
       coalesce(sum(cogs), 0)::DECIMAL(22,2) AS cogs, coalesce(sum(gross_profit), 0)::DECIMAL(22,2) AS gross_profit,
       coalesce(sum(revenue) FILTER (churned), 0)::DECIMAL(22,2) AS churned_revenue
FROM unnest(['none', 'channel', 'category', 'product', 'customer', 'dates', 'combined']) names(selection)
LEFT JOIN selected USING (selection) GROUP BY selection

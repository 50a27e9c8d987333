-- uses: described_sales
SELECT ['month,channel,band', 'month,channel', 'month,band', 'month', 'channel,band', 'channel', 'band', 'all']
           [grouping(sale_month, channel_name, income_band) + 1] AS grouped_by,
       sale_month, channel_name, income_band, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS total_revenue,
       count(DISTINCT customer_id) FILTER (churned) AS churned_buyers,
       coalesce(sum(revenue) FILTER (churned), 0)::DECIMAL(22,2) AS churned_revenue,
       churned_revenue / nullif(total_revenue, 0) AS churned_share
FROM (SELECT *, date_trunc('month', full_date)::DATE AS sale_month FROM described_sales)
WHERE channel_name IN ('online', 'mobile') GROUP BY CUBE (sale_month, channel_name, income_band)

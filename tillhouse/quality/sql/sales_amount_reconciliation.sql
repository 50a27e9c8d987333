-- uses: valid_sales
SELECT date_trunc('month', order_date)::DATE AS order_month, channel, count(*) AS num_sales,
       count(*) - count(unit_price) AS unpriced,
       count(*) FILTER (revenue <> quantity * unit_price::DECIMAL(24,2)) AS revenue_mismatches,
       coalesce(sum(revenue - quantity * unit_price::DECIMAL(24,2)), 0) AS revenue_gap,
       count(*) - count(cogs) AS uncosted,
       count(*) FILTER (gross_profit + cogs <> revenue) AS profit_mismatches,
       coalesce(sum(gross_profit + cogs - revenue), 0) AS profit_gap
FROM valid_sales GROUP BY ALL

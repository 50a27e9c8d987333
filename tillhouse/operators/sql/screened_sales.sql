-- Every staged sale with its typed values and the columns that fail.
SELECT *, concat_ws(',',
    IF(customer_id <> '', NULL, 'customer_id'),
    IF(product_id <> '', NULL, 'product_id'),
    IF(channel <> '', NULL, 'channel'),
    IF(year(sold_on) BETWEEN 2020 AND 2030, NULL, 'order_date'),
    IF(category <> '', NULL, 'category'),
    IF(product_name <> '', NULL, 'product_name'),
    IF(region <> '', NULL, 'region'),
    IF(units > 0, NULL, 'quantity'),
    IF(amount >= 0, NULL, 'revenue'),
    IF(cost <> '' AND cogs IS NULL, 'cost', NULL),
    IF(profit IS NULL, 'gross_profit', NULL)) AS failed_columns
FROM (
    SELECT *,
        TRY_CAST(regexp_extract(order_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS sold_on,
        TRY_CAST(regexp_extract(quantity, '^ *([+-]?\d+) *$', 1) AS INT) AS units,
        TRY_CAST(regexp_extract(unit_price, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1) AS DECIMAL(18,3)) AS raw_price,
        TRY_CAST(regexp_extract(revenue, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1) AS DECIMAL(18,3)) AS raw_amount,
        TRY_CAST(regexp_extract(cost, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1) AS DECIMAL(18,3)) AS raw_cogs,
        TRY_CAST(regexp_extract(gross_profit, '^ *([+-]?\d+(\.\d{1,3})?)\d* *$', 1) AS DECIMAL(18,3)) AS raw_profit,
        TRY_CAST(round(raw_price, 2) AS DECIMAL(12,2)) AS price,
        TRY_CAST(round(raw_amount, 2) AS DECIMAL(12,2)) AS amount,
        TRY_CAST(round(raw_cogs, 2) AS DECIMAL(12,2)) AS cogs,
        TRY_CAST(round(raw_profit, 2) AS DECIMAL(12,2)) AS profit
    FROM stg_sales
)

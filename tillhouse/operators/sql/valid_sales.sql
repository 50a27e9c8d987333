-- uses: screened_sales
SELECT nullif(order_id, '') AS order_id, customer_id, product_id, channel, sold_on AS order_date, category,
       product_name, region, units AS quantity, price AS unit_price, amount AS revenue, cogs,
       profit AS gross_profit, loaded_at
FROM screened_sales WHERE failed_columns = ''

-- The sales that a load appends, without their own ids. New channels have a null id here.
-- uses: valid_sales
SELECT order_id, customer_id, product_id, strftime(order_date, '%Y%m%d')::INT AS date_key, channel_id,
       channel AS channel_name, quantity, revenue, cogs, gross_profit
FROM valid_sales LEFT JOIN dim_channel ON channel = dim_channel.channel_name

-- uses: screened_sales
SELECT order_id, customer_id, loaded_at, failed_columns FROM screened_sales WHERE failed_columns <> ''

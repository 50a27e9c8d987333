-- uses: valid_sales
WITH sold AS (
    SELECT product_id, first([category, product_name] ORDER BY loaded_at, category, product_name) AS earliest,
           count(DISTINCT [category, product_name]) AS variants
    FROM valid_sales GROUP BY product_id
)
SELECT product_id, coalesce(category, earliest[1]) AS category, coalesce(product_name, earliest[2]) AS product_name,
       created_at IS NULL AS is_new, coalesce(variants, 0) AS staged_variants
FROM dim_product FULL JOIN sold USING (product_id)

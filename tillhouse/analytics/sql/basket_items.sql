-- Each product of each basket once, with the number of all baskets.
-- uses: dated_sales
SELECT *, max(basket) OVER () AS all_baskets
FROM (SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, full_date) AS basket, product_id FROM dated_sales)

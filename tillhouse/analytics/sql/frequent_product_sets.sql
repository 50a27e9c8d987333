-- uses: basket_items
WITH RECURSIVE found(members, holders, all_baskets) AS (
    SELECT [product_id], list(basket), all_baskets FROM basket_items GROUP BY product_id, all_baskets
    UNION ALL
    SELECT list_append(members, product_id), list(basket), all_baskets
    FROM (SELECT members, unnest(holders) AS basket FROM found) JOIN basket_items USING (basket)
    WHERE product_id > members[-1]
    GROUP BY members, product_id, all_baskets HAVING count(*) >= 3 AND 1000 * count(*) >= all_baskets
)
SELECT array_to_string(members, '|') AS products, len(members)::INT AS set_size, len(holders) AS baskets,
       len(holders) / all_baskets AS support
FROM found WHERE len(members) > 1

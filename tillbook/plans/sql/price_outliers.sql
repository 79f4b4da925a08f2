WITH medians AS (
    SELECT product_id, prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1] AS twice
    FROM (SELECT product_id, list_sort(list(price)) AS prices FROM items WHERE price IS NOT NULL GROUP BY 1)
    WHERE len(prices) >= 5
)
SELECT order_id, order_item_id, product_id, seller_id, price::DOUBLE AS price,
       twice::DOUBLE / 2 AS median_price,
       CASE WHEN 2 * price > twice THEN 'high' ELSE 'low' END AS direction
FROM items JOIN medians USING (product_id)
WHERE twice > 0 AND (2 * price > 5 * twice OR 10 * price < twice)

SELECT product_id, count(*) AS approx_quantity, (sum(count(*)) OVER ())::BIGINT AS total_items
FROM items
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY approx_quantity * 1000 >= total_items

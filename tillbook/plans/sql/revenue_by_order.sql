SELECT order_id, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM items
WHERE order_id IS NOT NULL
GROUP BY order_id

SELECT order_id, order_item_id, product_id, revenue::DOUBLE AS revenue,
       min(order_purchase_timestamp) AS purchased_at, count(*) AS order_rows
FROM order_rows JOIN numbered_items USING (order_id)
WHERE year(order_purchase_timestamp) = 2024
GROUP BY row_no, order_id, order_item_id, product_id, revenue
